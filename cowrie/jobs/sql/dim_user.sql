-- The user dimension: fifteen attributes per staged user row.
SELECT user_id, username, email, phone_clean AS phone, date_of_birth, country_norm AS country,
       kyc_status_norm AS kyc_status, account_type_norm AS account_type, status_norm AS account_status,
       tier_norm AS tier, registration_source, created_at_ts AS created_at, last_login_ts AS last_login,
       verification_date_ts AS verification_date, updated_at_ts AS updated_at
FROM stg_user
