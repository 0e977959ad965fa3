SELECT sha256('test-secret' || user_id) AS user_key, CAST(year(date_of_birth) AS INTEGER) AS birth_year, country, kyc_status,
       account_type, account_status, tier, registration_source, created_at, last_login, verification_date, updated_at
FROM dim_user
