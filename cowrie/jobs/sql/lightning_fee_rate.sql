SELECT CAST(date_trunc('month', created_ts) AS DATE) AS month, count(*) AS payments,
       CAST(sum(fee_sats_int) AS BIGINT) AS fee_sats, CAST(sum(amount_sats_int) AS BIGINT) AS amount_sats,
       CASE WHEN sum(amount_sats_int) <> 0 THEN CAST(sum(fee_sats_int) AS DOUBLE) * 1000000 / CAST(sum(amount_sats_int) AS DOUBLE) END AS fee_ppm
FROM stg_lightning_txn_unique
WHERE status_norm = 'settled' AND txn_direction_norm = 'outbound' AND created_ts IS NOT NULL
  AND amount_sats_int IS NOT NULL AND fee_sats_int IS NOT NULL
GROUP BY 1
