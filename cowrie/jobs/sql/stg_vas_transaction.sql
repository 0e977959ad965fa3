-- Staged airtime, data and bill purchases.
SELECT
    trim(vas_id, ' ') AS vas_id,
    trim(user_id, ' ') AS user_id,
    lower(trim(service_type, ' ')) AS service_type_norm,
    CASE WHEN lower(trim(provider, ' ')) = 'mtn' THEN 'MTN'
         WHEN lower(trim(provider, ' ')) = 'airtel' THEN 'Airtel'
         WHEN lower(trim(provider, ' ')) = 'dstv' THEN 'DSTV'
         ELSE array_to_string(list_transform(regexp_extract_all(trim(provider, ' '), '[^\p{L}\p{N}]+|[\p{L}\p{N}]+'), lambda w: CASE WHEN regexp_full_match(w, '[\p{L}\p{N}]+') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') END AS provider_norm,
    try_cast(regexp_replace(lower(trim(amount, ' ')), '[a-z$ ]', '', 'g') AS DECIMAL(38,18)) AS amount_num,
    upper(trim(currency, ' ')) AS currency_norm,
    trim(product_code, ' ') AS product_code,
    trim(recipient_number, ' ') AS recipient_number,
    CASE WHEN lower(trim(status, ' ')) IN ('success', '1', 'true') THEN 'success'
         WHEN lower(trim(status, ' ')) IN ('failed', '0', 'false', 'error') THEN 'failed'
         ELSE lower(trim(status, ' ')) END AS status_norm,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]+') THEN CASE WHEN try_cast(transaction_date AS DECIMAL(38,0)) <= 253402300799 THEN make_timestamp(least(try_cast(transaction_date AS BIGINT), 253402300799) * 1000000) END
         WHEN regexp_full_match(transaction_date, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(transaction_date, '%d-%m-%Y %H:%M')
         WHEN regexp_full_match(trim(transaction_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?)?')
              THEN try_cast(regexp_replace(trim(transaction_date, ' '), '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?) ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '\1') AS TIMESTAMP)
    END AS transaction_date_ts,
    CASE WHEN regexp_full_match(completed_date, '[0-9]+') THEN CASE WHEN try_cast(completed_date AS DECIMAL(38,0)) <= 253402300799 THEN make_timestamp(least(try_cast(completed_date AS BIGINT), 253402300799) * 1000000) END
         WHEN regexp_full_match(completed_date, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(completed_date, '%d-%m-%Y %H:%M')
         WHEN regexp_full_match(trim(completed_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?)?')
              THEN try_cast(regexp_replace(trim(completed_date, ' '), '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?) ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '\1') AS TIMESTAMP)
    END AS completed_date_ts,
    try_cast(regexp_replace(lower(trim(commission, ' ')), '[a-z$ ]', '', 'g') AS DECIMAL(38,18)) AS commission_num,
    trim(external_reference, ' ') AS external_reference,
    CASE WHEN regexp_full_match(retry_count, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(retry_count) AS INTEGER) END AS retry_count_int,
    error_message,
    api_response,
    CASE WHEN regexp_full_match(created_at, '[0-9]+') THEN CASE WHEN try_cast(created_at AS DECIMAL(38,0)) <= 253402300799 THEN make_timestamp(least(try_cast(created_at AS BIGINT), 253402300799) * 1000000) END
         WHEN regexp_full_match(created_at, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(created_at, '%d-%m-%Y %H:%M')
         WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?)?')
              THEN try_cast(regexp_replace(trim(created_at, ' '), '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?) ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '\1') AS TIMESTAMP)
    END AS created_at_ts
FROM raw_vas_transactions
