-- Staged user accounts; ages on 2025-01-01.
SELECT
    trim(user_id, ' ') AS user_id,
    trim(username, ' ') AS username,
    trim(email_address, ' ') AS email,
    regexp_replace(trim(phone, ' '), '[^0-9+]', '', 'g') AS phone_clean,
    CASE WHEN lower(trim(country, ' ')) IN ('nigeria', 'ng') THEN 'Nigeria'
         ELSE array_to_string(list_transform(
                  regexp_extract_all(trim(country, ' '), '[^\p{L}\p{N}]+|[\p{L}\p{N}]+'),
                  lambda w: CASE WHEN regexp_full_match(w, '[\p{L}\p{N}]+') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')
    END AS country_norm,
    CASE WHEN lower(trim(kyc_status, ' ')) IN ('verified', '1', 'true') THEN 'verified'
         WHEN lower(trim(kyc_status, ' ')) = 'pending' THEN 'pending'
         WHEN lower(trim(kyc_status, ' ')) IN ('unverified', 'not verified', '0', 'false') THEN 'unverified'
         ELSE lower(trim(kyc_status, ' ')) END AS kyc_status_norm,
    lower(trim(account_type, ' ')) AS account_type_norm,
    CASE WHEN lower(trim(status, ' ')) IN ('active', '1', 'true') THEN 'active'
         WHEN lower(trim(status, ' ')) IN ('inactive', '0', 'false') THEN 'inactive'
         ELSE lower(trim(status, ' ')) END AS status_norm,
    CASE WHEN lower(trim(tier, ' ')) IN ('tier1', 'tier 1', '1', 'basic') THEN 'tier1'
         WHEN lower(trim(tier, ' ')) IN ('tier2', 'tier 2', '2') THEN 'tier2'
         WHEN lower(trim(tier, ' ')) IN ('tier3', 'tier 3', '3') THEN 'tier3'
         ELSE lower(trim(tier, ' ')) END AS tier_norm,
    trim(referral_code, ' ') AS referral_code,
    trim(referred_by, ' ') AS referred_by,
    trim(wallet_address, ' ') AS wallet_address,
    trim(registration_source, ' ') AS registration_source,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_of_birth AS DATE)
    END AS date_of_birth,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}') THEN CAST(date_of_birth AS INTEGER)
         ELSE CAST(trunc((20250101 - (year(b.d) * 10000 + month(b.d) * 100 + day(b.d))) / 10000) AS INTEGER)
    END AS age,
    CASE WHEN regexp_full_match(created_at, '[0-9]+') THEN CASE WHEN try_cast(created_at AS DECIMAL(38,0)) <= 253402300799 THEN make_timestamp(least(try_cast(created_at AS BIGINT), 253402300799) * 1000000) END
         WHEN regexp_full_match(created_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(created_at, '%d/%m/%Y %H:%M:%S')
         WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP)
         WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_cast(created_at AS TIMESTAMP)
    END AS created_at_ts,
    CASE WHEN regexp_full_match(verification_date, '[0-9]+') THEN CASE WHEN try_cast(verification_date AS DECIMAL(38,0)) <= 253402300799 THEN make_timestamp(least(try_cast(verification_date AS BIGINT), 253402300799) * 1000000) END
         WHEN regexp_full_match(verification_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(verification_date AS TIMESTAMP)
         WHEN regexp_full_match(verification_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(verification_date AS TIMESTAMP)
    END AS verification_date_ts,
    CASE WHEN regexp_full_match(last_login, '[0-9]+') THEN CASE WHEN try_cast(last_login AS DECIMAL(38,0)) <= 253402300799 THEN make_timestamp(least(try_cast(last_login AS BIGINT), 253402300799) * 1000000) END
         WHEN regexp_full_match(last_login, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(last_login, '%d/%m/%Y %H:%M:%S')
         WHEN regexp_full_match(last_login, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(last_login AS TIMESTAMP)
         WHEN regexp_full_match(last_login, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_cast(last_login AS TIMESTAMP)
    END AS last_login_ts,
    CASE WHEN regexp_full_match(updated_at, '[0-9]+') THEN CASE WHEN try_cast(updated_at AS DECIMAL(38,0)) <= 253402300799 THEN make_timestamp(least(try_cast(updated_at AS BIGINT), 253402300799) * 1000000) END
         WHEN regexp_full_match(updated_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(updated_at, '%d/%m/%Y %H:%M:%S')
         WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(updated_at AS TIMESTAMP)
         WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_cast(updated_at AS TIMESTAMP)
    END AS updated_at_ts,
    CASE WHEN regexp_full_match(total_transactions, '[0-9]+') THEN try_cast(total_transactions AS INTEGER) END AS total_transactions_int,
    try_cast(CASE WHEN strpos(b.digits, '.') = 0 THEN b.digits
                  ELSE replace(left(b.digits, length(b.digits) - strpos(reverse(b.digits), '.')), '.', '')
                       || right(b.digits, strpos(reverse(b.digits), '.')) END AS DECIMAL(38,18)) AS account_balance_num,
    trim(notes, ' ') AS notes
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE)
             WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_of_birth AS DATE) END AS d,
        regexp_replace(trim(account_balance, ' '), '[^0-9.]', '', 'g') AS digits
    FROM raw_users
) AS b
WHERE trim(user_id, ' ') IS NOT NULL
