SELECT retry_count_int, count(*) AS purchases, count(*) FILTER (WHERE status_norm = 'success') AS succeeded,
       count(*) FILTER (WHERE status_norm = 'failed') AS failed,
       CAST(count(*) FILTER (WHERE status_norm = 'success') AS DOUBLE) / count(*) AS success_rate
FROM stg_vas_transaction_unique GROUP BY 1
