SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, currency, txn_type, count(*) AS txns,
       sum(amount) AS amount, sum(usd_value) AS usd_value, sum(fee) AS fee
FROM fact_onchain_txn WHERE status = 'completed' AND created_date IS NOT NULL GROUP BY 1, 2, 3
