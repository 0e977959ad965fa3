SELECT 'fact_lightning_txn' AS fact_name, max(created_ts) AS high_water_mark, count(*) AS n_rows, count(*) FILTER (WHERE created_ts IS NULL) AS null_cursor_rows FROM fact_lightning_txn
UNION ALL SELECT 'fact_onchain_txn', max(created_date), count(*), count(*) FILTER (WHERE created_date IS NULL) FROM fact_onchain_txn
UNION ALL SELECT 'fact_p2p_txn', max(created_at), count(*), count(*) FILTER (WHERE created_at IS NULL) FROM fact_p2p_txn
UNION ALL SELECT 'fact_vas_txn', max(created_at), count(*), count(*) FILTER (WHERE created_at IS NULL) FROM fact_vas_txn
