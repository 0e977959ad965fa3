SELECT CAST(date_trunc('month', created_at_ts) AS DATE) AS month, provider_norm, count(*) AS purchases,
       sum(commission_num) AS commission, sum(amount_num) AS amount
FROM stg_vas_transaction_unique WHERE status_norm = 'success' AND currency_norm = 'NGN' AND created_at_ts IS NOT NULL GROUP BY 1, 2
