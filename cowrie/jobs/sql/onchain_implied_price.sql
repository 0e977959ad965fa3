SELECT CAST(created_at_ts AS DATE) AS day, currency_norm, count(*) AS txns, sum(usd_value_num) AS usd_total,
       sum(amount_num) AS coin_total, CAST(sum(usd_value_num) AS DOUBLE) / CAST(sum(amount_num) AS DOUBLE) AS implied_price
FROM stg_onchain_txn_unique
WHERE status_norm = 'completed' AND currency_norm IN ('BTC', 'ETH') AND created_at_ts IS NOT NULL
  AND usd_value_num IS NOT NULL AND amount_num > 0
GROUP BY 1, 2
