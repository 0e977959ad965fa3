SELECT 'fact_lightning_txn' AS fact_name, 'user' AS role, user_id AS user_ref, count(*) AS n_rows FROM stg_lightning_txn WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM dim_user) GROUP BY user_id
UNION ALL
SELECT 'fact_onchain_txn' AS fact_name, 'user' AS role, user_id AS user_ref, count(*) AS n_rows FROM stg_onchain_txn WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM dim_user) GROUP BY user_id
UNION ALL
SELECT 'fact_p2p_txn' AS fact_name, 'sender' AS role, sender_id AS user_ref, count(*) AS n_rows FROM stg_p2p_transactions WHERE sender_id IS NULL OR sender_id NOT IN (SELECT user_id FROM dim_user) GROUP BY sender_id
UNION ALL
SELECT 'fact_p2p_txn' AS fact_name, 'receiver' AS role, receiver_id AS user_ref, count(*) AS n_rows FROM stg_p2p_transactions WHERE receiver_id IS NULL OR receiver_id NOT IN (SELECT user_id FROM dim_user) GROUP BY receiver_id
UNION ALL
SELECT 'fact_vas_txn' AS fact_name, 'user' AS role, user_id AS user_ref, count(*) AS n_rows FROM stg_vas_transaction WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM dim_user) GROUP BY user_id
