WITH previous AS (SELECT * FROM fact_onchain_txn_landed_before_cut),
batch AS (
    SELECT * FROM fact_onchain_txn
    WHERE created_date > (SELECT max(created_date) FROM previous) OR ((SELECT max(created_date) FROM previous) IS NULL AND created_date IS NOT NULL)
)
SELECT * FROM previous
WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM batch WHERE transaction_id IS NOT NULL)
UNION ALL
SELECT * FROM batch
