-- Staged on-chain transfers.
SELECT
    trim(transaction_id, ' ') AS transaction_id,
    trim(txn_hash, ' ') AS txn_hash,
    trim(user_id, ' ') AS user_id,
    lower(trim(txn_type, ' ')) AS txn_type,
    CASE WHEN regexp_matches(regexp_replace(trim(amount, ' '), '[^0-9.]', '', 'g'), '[0-9]') THEN try_cast(regexp_replace(trim(amount, ' '), '[^0-9.]', '', 'g') AS DECIMAL(38,18)) END AS amount_num,
    CASE WHEN regexp_matches(regexp_replace(trim(usd_value, ' '), '[^0-9.]', '', 'g'), '[0-9]') THEN try_cast(regexp_replace(trim(usd_value, ' '), '[^0-9.]', '', 'g') AS DECIMAL(38,18)) END AS usd_value_num,
    CASE WHEN regexp_matches(regexp_replace(trim(fee, ' '), '[^0-9.]', '', 'g'), '[0-9]') THEN try_cast(regexp_replace(trim(fee, ' '), '[^0-9.]', '', 'g') AS DECIMAL(38,18)) END AS fee_num,
    CASE WHEN lower(trim(currency, ' ')) IN ('btc', 'bitcoin') THEN 'BTC'
         WHEN lower(trim(currency, ' ')) IN ('eth', 'ethereum') THEN 'ETH'
         ELSE upper(trim(currency, ' ')) END AS currency_norm,
    trim(from_address, ' ') AS from_address,
    trim(to_address, ' ') AS to_address,
    CASE WHEN regexp_full_match(block_number, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(block_number) AS BIGINT) END AS block_number,
    CASE WHEN regexp_full_match(confirmations, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(confirmations) AS INTEGER) END AS confirmations,
    CASE WHEN lower(trim(status, ' ')) IN ('completed', 'success', '1', 'true') THEN 'completed'
         WHEN lower(trim(status, ' ')) IN ('failed', 'error', '0', 'false') THEN 'failed'
         ELSE lower(trim(status, ' ')) END AS status_norm,
    CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_date AS TIMESTAMP)
         WHEN regexp_full_match(created_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(created_date, '%d/%m/%Y %H:%M:%S')
    END AS created_at_ts,
    CASE WHEN regexp_full_match(completed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(completed_date AS TIMESTAMP)
         WHEN regexp_full_match(completed_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(completed_date, '%d/%m/%Y %H:%M:%S')
    END AS completed_date_ts,
    CASE WHEN lower(trim(network, ' ')) IN ('mainnet', 'bitcoin') THEN 'mainnet'
         ELSE lower(trim(network, ' ')) END AS network_norm,
    notes
FROM raw_onchain_txn
