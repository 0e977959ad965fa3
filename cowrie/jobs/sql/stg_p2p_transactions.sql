-- Staged peer-to-peer transfers.
SELECT
    trim(txn_id, ' ') AS txn_id,
    trim(sender_id, ' ') AS sender_id,
    trim(receiver_id, ' ') AS receiver_id,
    CASE WHEN regexp_matches(regexp_replace(trim(amount, ' '), '[^0-9.]', '', 'g'), '[0-9]') THEN try_cast(regexp_replace(trim(amount, ' '), '[^0-9.]', '', 'g') AS DECIMAL(38,18)) END AS amount_num,
    CASE WHEN regexp_matches(regexp_replace(trim(exchange_rate, ' '), '[^0-9.]', '', 'g'), '[0-9]') THEN try_cast(regexp_replace(trim(exchange_rate, ' '), '[^0-9.]', '', 'g') AS DECIMAL(38,18)) END AS exchange_rate_num,
    CASE WHEN regexp_matches(regexp_replace(trim(fee, ' '), '[^0-9.]', '', 'g'), '[0-9]') THEN try_cast(regexp_replace(trim(fee, ' '), '[^0-9.]', '', 'g') AS DECIMAL(38,18)) END AS fee_num,
    CASE WHEN lower(trim(currency, ' ')) IN ('ngn', 'naira') THEN 'NGN'
         WHEN lower(trim(currency, ' ')) = 'usd' THEN 'USD'
         ELSE upper(trim(currency, ' ')) END AS currency_norm,
    lower(trim(fee_bearer, ' ')) AS fee_bearer_norm,
    CASE WHEN lower(trim(status, ' ')) IN ('completed', '1', 'true') THEN 'completed'
         WHEN lower(trim(status, ' ')) IN ('cancelled', 'failed', '0', 'false') THEN 'cancelled'
         ELSE lower(trim(status, ' ')) END AS status_norm,
    CASE WHEN lower(trim(payment_method, ' ')) IN ('bank_transfer', 'bank') THEN 'bank_transfer'
         ELSE lower(trim(payment_method, ' ')) END AS payment_method_norm,
    trim(reference_number, ' ') AS reference_number,
    description,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(transaction_date, '%d-%m-%Y %H:%M') END AS transaction_date_ts,
    CASE WHEN regexp_full_match(completed_at, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(completed_at, '%d-%m-%Y %H:%M') END AS completed_at_ts,
    CASE WHEN regexp_full_match(cancelled_at, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(cancelled_at, '%d-%m-%Y %H:%M') END AS cancelled_at_ts,
    CASE WHEN regexp_full_match(created_at, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(created_at, '%d-%m-%Y %H:%M') END AS created_at_ts,
    CASE WHEN lower(trim(dispute_status, ' ')) IN ('none', 'null', '') THEN 'none'
         ELSE lower(trim(dispute_status, ' ')) END AS dispute_status_norm
FROM raw_p2p_transactions
