WITH previous AS (SELECT * FROM fact_p2p_txn_landed_before_cut),
batch AS (
    SELECT * FROM fact_p2p_txn
    WHERE created_at > (SELECT max(created_at) FROM previous) OR ((SELECT max(created_at) FROM previous) IS NULL AND created_at IS NOT NULL)
)
SELECT * FROM previous
WHERE txn_id IS NULL OR txn_id NOT IN (SELECT txn_id FROM batch WHERE txn_id IS NOT NULL)
UNION ALL
SELECT * FROM batch
