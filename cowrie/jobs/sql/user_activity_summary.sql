WITH act AS (
    SELECT user_id AS ref, 'l' AS role, created_ts AS event_ts FROM stg_lightning_txn_unique
    UNION ALL SELECT user_id, 'o', created_at_ts FROM stg_onchain_txn_unique
    UNION ALL SELECT user_id, 'v', created_at_ts FROM stg_vas_transaction_unique
    UNION ALL SELECT sender_id, 's', created_at_ts FROM stg_p2p_transactions_unique
    UNION ALL SELECT receiver_id, 'r', created_at_ts FROM stg_p2p_transactions_unique
), users AS (SELECT DISTINCT user_id FROM dim_user)
SELECT u.user_id,
       count(*) FILTER (WHERE role = 'l') AS lightning_txns,
       count(*) FILTER (WHERE role = 'o') AS onchain_txns,
       count(*) FILTER (WHERE role = 's') AS p2p_sent,
       count(*) FILTER (WHERE role = 'r') AS p2p_received,
       count(*) FILTER (WHERE role = 'v') AS vas_txns,
       min(event_ts) AS first_txn_at, max(event_ts) AS last_txn_at
FROM users AS u LEFT JOIN act ON act.ref = u.user_id
GROUP BY u.user_id
