SELECT country_norm,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'under_18' WHEN age <= 24 THEN '18-24'
            WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54'
            WHEN age <= 64 THEN '55-64' ELSE '65+' END AS band,
       count(DISTINCT user_id) AS users
FROM stg_user_unique GROUP BY 1, 2
