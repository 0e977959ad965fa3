SELECT provider_norm, service_type_norm, count(*) AS purchases,
       count(*) FILTER (WHERE status_norm = 'success') AS succeeded, count(*) FILTER (WHERE status_norm = 'failed') AS failed,
       CAST(count(*) FILTER (WHERE status_norm = 'success') AS DOUBLE) / count(*) AS success_rate,
       sum(amount_num) FILTER (WHERE status_norm = 'success' AND currency_norm = 'NGN') AS ngn_value
FROM stg_vas_transaction_unique GROUP BY 1, 2
