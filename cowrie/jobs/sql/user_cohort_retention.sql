WITH cohorts AS (
    SELECT user_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month
    FROM dim_user GROUP BY user_id HAVING min(created_at) IS NOT NULL
), act AS (
    SELECT DISTINCT ref AS user_id, CAST(date_trunc('month', event_ts) AS DATE) AS active_month FROM (
        SELECT user_id AS ref, created_ts AS event_ts FROM stg_lightning_txn_unique
        UNION ALL SELECT user_id, created_at_ts FROM stg_onchain_txn_unique
        UNION ALL SELECT user_id, created_at_ts FROM stg_vas_transaction_unique
        UNION ALL SELECT sender_id, created_at_ts FROM stg_p2p_transactions_unique
    ) WHERE ref IS NOT NULL AND event_ts IS NOT NULL
), sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.active_month) - year(c.cohort_month)) * 12 + month(a.active_month) - month(c.cohort_month) AS INTEGER) AS months_since,
       s.cohort_users, count(DISTINCT c.user_id) AS active_users
FROM cohorts AS c JOIN act AS a ON a.user_id = c.user_id JOIN sizes AS s ON s.cohort_month = c.cohort_month
WHERE a.active_month >= c.cohort_month
GROUP BY 1, 2, 3
