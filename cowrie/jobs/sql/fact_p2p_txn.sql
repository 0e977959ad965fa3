-- First build of the P2P fact, enriched for both roles.
SELECT t.txn_id, t.sender_id, s.username AS sender_username, s.country AS sender_country,
       t.receiver_id, r.username AS receiver_username, r.country AS receiver_country,
       t.amount_num AS amount, t.currency_norm AS currency, t.fee_num AS fee, t.status_norm AS status,
       t.created_at_ts AS created_at, t.completed_at_ts AS completed_at
FROM stg_p2p_transactions AS t
LEFT JOIN dim_user AS s ON t.sender_id = s.user_id
LEFT JOIN dim_user AS r ON t.receiver_id = r.user_id
