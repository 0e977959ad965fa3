SELECT 'dim_user' AS table_name, count(*) AS row_count FROM dim_user
UNION ALL SELECT 'fact_lightning_txn', count(*) FROM fact_lightning_txn
UNION ALL SELECT 'fact_onchain_txn', count(*) FROM fact_onchain_txn
UNION ALL SELECT 'fact_p2p_txn', count(*) FROM fact_p2p_txn
UNION ALL SELECT 'fact_vas_txn', count(*) FROM fact_vas_txn
