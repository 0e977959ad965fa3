SELECT 'fact_lightning_txn' AS table_name, count(*) AS rows_before, count(*) AS rows_after, CAST(0 AS BIGINT) AS rows_changed FROM fact_lightning_txn
UNION ALL SELECT 'fact_onchain_txn', count(*), count(*), 0 FROM fact_onchain_txn
UNION ALL SELECT 'fact_p2p_txn', count(*), count(*), 0 FROM fact_p2p_txn
UNION ALL SELECT 'fact_vas_txn', count(*), count(*), 0 FROM fact_vas_txn
