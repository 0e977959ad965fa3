SELECT user_id, max(last_login) AS last_login,
       CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(max(last_login))) / 86400000000) AS INTEGER) AS days_idle
FROM dim_user WHERE account_status = 'active' GROUP BY user_id
HAVING max(last_login) IS NOT NULL AND max(last_login) < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY
