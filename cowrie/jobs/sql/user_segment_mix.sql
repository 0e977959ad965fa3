SELECT country, kyc_status, tier, account_status, count(DISTINCT user_id) AS users, count(*) AS "rows"
FROM dim_user GROUP BY 1, 2, 3, 4
