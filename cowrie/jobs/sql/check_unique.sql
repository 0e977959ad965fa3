SELECT 'dim_user' AS model_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS n_rows FROM dim_user WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_lightning_txn' AS model_name, 'lightning_id' AS column_name, CAST(lightning_id AS VARCHAR) AS value, count(*) AS n_rows FROM fact_lightning_txn WHERE lightning_id IS NOT NULL GROUP BY lightning_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_onchain_txn' AS model_name, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS value, count(*) AS n_rows FROM fact_onchain_txn WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_p2p_txn' AS model_name, 'txn_id' AS column_name, CAST(txn_id AS VARCHAR) AS value, count(*) AS n_rows FROM fact_p2p_txn WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_vas_txn' AS model_name, 'vas_id' AS column_name, CAST(vas_id AS VARCHAR) AS value, count(*) AS n_rows FROM fact_vas_txn WHERE vas_id IS NOT NULL GROUP BY vas_id HAVING count(*) > 1
