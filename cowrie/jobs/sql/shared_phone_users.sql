SELECT phone_clean, count(DISTINCT user_id) AS users, list_sort(list(DISTINCT user_id)) AS user_ids
FROM stg_user WHERE phone_clean IS NOT NULL AND length(phone_clean) >= 7
GROUP BY phone_clean HAVING count(DISTINCT user_id) >= 2
