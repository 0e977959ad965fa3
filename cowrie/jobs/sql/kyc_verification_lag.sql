WITH v AS (
    SELECT DISTINCT user_id, created_at, verification_date FROM dim_user
    WHERE kyc_status = 'verified' AND created_at IS NOT NULL AND verification_date IS NOT NULL
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(DISTINCT user_id) AS users,
       avg((epoch_us(verification_date) - epoch_us(created_at)) / 3600000000.0) AS avg_lag_hours,
       max((epoch_us(verification_date) - epoch_us(created_at)) / 3600000000.0) AS max_lag_hours,
       count(*) FILTER (WHERE verification_date < created_at) AS negative_lags
FROM v GROUP BY 1
