-- First build of the Lightning fact.
SELECT t.lightning_id, t.payment_hash, t.user_id, u.username, u.country, u.account_type,
       t.txn_direction_norm AS txn_direction, t.amount_sats_int AS amount_sats, t.amount_btc_num AS amount_btc,
       t.fee_sats_int AS fee_sats, t.status_norm AS status, t.payment_request, t.destination, t.route_hints,
       t.is_keysend_bool AS is_keysend, t.preimage, t.memo, t.txn_timestamp, t.settled_at_ts, t.expiry_ts, t.created_ts
FROM stg_lightning_txn AS t LEFT JOIN dim_user AS u ON t.user_id = u.user_id
