-- First build of the on-chain fact.
SELECT t.transaction_id, t.txn_hash, t.user_id, u.username, u.country, u.account_type, t.txn_type,
       t.amount_num AS amount, t.currency_norm AS currency, t.usd_value_num AS usd_value, t.fee_num AS fee,
       t.from_address, t.to_address, t.block_number, t.confirmations, t.status_norm AS status,
       t.network_norm AS network, t.created_at_ts AS created_date, t.completed_date_ts AS completed_date, t.notes
FROM stg_onchain_txn AS t LEFT JOIN dim_user AS u ON t.user_id = u.user_id
