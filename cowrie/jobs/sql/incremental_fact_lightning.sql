WITH previous AS (SELECT * FROM fact_lightning_txn_landed_before_cut),
batch AS (
    SELECT * FROM fact_lightning_txn
    WHERE created_ts > (SELECT max(created_ts) FROM previous) OR ((SELECT max(created_ts) FROM previous) IS NULL AND created_ts IS NOT NULL)
)
SELECT * FROM previous
WHERE lightning_id IS NULL OR lightning_id NOT IN (SELECT lightning_id FROM batch WHERE lightning_id IS NOT NULL)
UNION ALL
SELECT * FROM batch
