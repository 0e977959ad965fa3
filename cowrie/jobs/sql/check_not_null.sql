SELECT 'dim_user' AS model_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed FROM dim_user
UNION ALL
SELECT 'fact_lightning_txn' AS model_name, 'lightning_id' AS column_name, count(*) FILTER (WHERE lightning_id IS NULL) AS null_rows, count(*) FILTER (WHERE lightning_id IS NULL) = 0 AS passed FROM fact_lightning_txn
UNION ALL
SELECT 'fact_lightning_txn' AS model_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed FROM fact_lightning_txn
UNION ALL
SELECT 'fact_onchain_txn' AS model_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_rows, count(*) FILTER (WHERE transaction_id IS NULL) = 0 AS passed FROM fact_onchain_txn
UNION ALL
SELECT 'fact_onchain_txn' AS model_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed FROM fact_onchain_txn
UNION ALL
SELECT 'fact_p2p_txn' AS model_name, 'txn_id' AS column_name, count(*) FILTER (WHERE txn_id IS NULL) AS null_rows, count(*) FILTER (WHERE txn_id IS NULL) = 0 AS passed FROM fact_p2p_txn
UNION ALL
SELECT 'fact_p2p_txn' AS model_name, 'sender_id' AS column_name, count(*) FILTER (WHERE sender_id IS NULL) AS null_rows, count(*) FILTER (WHERE sender_id IS NULL) = 0 AS passed FROM fact_p2p_txn
UNION ALL
SELECT 'fact_p2p_txn' AS model_name, 'receiver_id' AS column_name, count(*) FILTER (WHERE receiver_id IS NULL) AS null_rows, count(*) FILTER (WHERE receiver_id IS NULL) = 0 AS passed FROM fact_p2p_txn
UNION ALL
SELECT 'fact_vas_txn' AS model_name, 'vas_id' AS column_name, count(*) FILTER (WHERE vas_id IS NULL) AS null_rows, count(*) FILTER (WHERE vas_id IS NULL) = 0 AS passed FROM fact_vas_txn
UNION ALL
SELECT 'fact_vas_txn' AS model_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed FROM fact_vas_txn
