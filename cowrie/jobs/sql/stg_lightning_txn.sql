-- Staged Lightning payments.
SELECT
    trim(lightning_id, ' ') AS lightning_id,
    trim(payment_hash, ' ') AS payment_hash,
    trim(user_id, ' ') AS user_id,
    CASE WHEN lower(trim(txn_direction, ' ')) IN ('inbound', 'in') THEN 'inbound'
         WHEN lower(trim(txn_direction, ' ')) IN ('outbound', 'out') THEN 'outbound'
         ELSE lower(trim(txn_direction, ' ')) END AS txn_direction_norm,
    CASE WHEN regexp_full_match(replace(trim(amount_sats, ' '), ',', ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(replace(trim(amount_sats, ' '), ',', '')) AS BIGINT) END AS amount_sats_int,
    try_cast(replace(trim(amount_btc, ' '), ',', '') AS DECIMAL(38,18)) AS amount_btc_num,
    CASE WHEN regexp_full_match(replace(trim(fee_sats, ' '), ',', ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(replace(trim(fee_sats, ' '), ',', '')) AS BIGINT) END AS fee_sats_int,
    CASE WHEN lower(trim(status, ' ')) IN ('settled', '1', 'true', 'success') THEN 'settled'
         WHEN lower(trim(status, ' ')) IN ('failed', '0', 'false', 'error') THEN 'failed'
         ELSE lower(trim(status, ' ')) END AS status_norm,
    trim(payment_request, ' ') AS payment_request,
    trim(destination, ' ') AS destination,
    route_hints,
    trim(preimage, ' ') AS preimage,
    memo,
    CASE WHEN regexp_full_match("timestamp", '[0-9]+') THEN CASE WHEN try_cast("timestamp" AS DECIMAL(38,0)) <= 253402300799 THEN make_timestamp(least(try_cast("timestamp" AS BIGINT), 253402300799) * 1000000) END
         WHEN regexp_full_match("timestamp", '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime("timestamp", '%d-%m-%Y %H:%M')
         WHEN regexp_full_match(trim("timestamp", ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?)?')
              THEN try_cast(regexp_replace(trim("timestamp", ' '), '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?) ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '\1') AS TIMESTAMP)
    END AS txn_timestamp,
    CASE WHEN regexp_full_match(settled_at, '[0-9]+') THEN CASE WHEN try_cast(settled_at AS DECIMAL(38,0)) <= 253402300799 THEN make_timestamp(least(try_cast(settled_at AS BIGINT), 253402300799) * 1000000) END
         WHEN regexp_full_match(settled_at, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(settled_at, '%d-%m-%Y %H:%M')
         WHEN regexp_full_match(trim(settled_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?)?')
              THEN try_cast(regexp_replace(trim(settled_at, ' '), '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?) ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '\1') AS TIMESTAMP)
    END AS settled_at_ts,
    CASE WHEN regexp_full_match(expiry, '[0-9]+') THEN CASE WHEN try_cast(expiry AS DECIMAL(38,0)) <= 253402300799 THEN make_timestamp(least(try_cast(expiry AS BIGINT), 253402300799) * 1000000) END
         WHEN regexp_full_match(expiry, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(expiry, '%d-%m-%Y %H:%M')
         WHEN regexp_full_match(trim(expiry, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?)?')
              THEN try_cast(regexp_replace(trim(expiry, ' '), '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?) ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '\1') AS TIMESTAMP)
    END AS expiry_ts,
    CASE WHEN regexp_full_match(created, '[0-9]+') THEN CASE WHEN try_cast(created AS DECIMAL(38,0)) <= 253402300799 THEN make_timestamp(least(try_cast(created AS BIGINT), 253402300799) * 1000000) END
         WHEN regexp_full_match(created, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(created, '%d-%m-%Y %H:%M')
         WHEN regexp_full_match(trim(created, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?)?')
              THEN try_cast(regexp_replace(trim(created, ' '), '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?) ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '\1') AS TIMESTAMP)
    END AS created_ts,
    CASE WHEN lower(trim(is_keysend, ' ')) IN ('true', '1', 'yes') THEN true
         WHEN lower(trim(is_keysend, ' ')) IN ('false', '0', 'no') THEN false END AS is_keysend_bool
FROM raw_lightning_txn
