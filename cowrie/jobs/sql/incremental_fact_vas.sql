WITH previous AS (SELECT * FROM fact_vas_txn_landed_before_cut),
batch AS (
    SELECT * FROM fact_vas_txn
    WHERE created_at > (SELECT max(created_at) FROM previous) OR ((SELECT max(created_at) FROM previous) IS NULL AND created_at IS NOT NULL)
)
SELECT * FROM previous
WHERE vas_id IS NULL OR vas_id NOT IN (SELECT vas_id FROM batch WHERE vas_id IS NOT NULL)
UNION ALL
SELECT * FROM batch
