SELECT CAST(date_trunc('month', created_ts) AS DATE) AS month, txn_direction_norm, count(*) AS payments,
       count(*) FILTER (WHERE status_norm = 'settled') AS settled, count(*) FILTER (WHERE status_norm = 'failed') AS failed,
       count(*) FILTER (WHERE status_norm = 'pending') AS pending,
       CAST(count(*) FILTER (WHERE status_norm = 'settled') AS DOUBLE) / count(*) AS settlement_rate
FROM stg_lightning_txn_unique WHERE created_ts IS NOT NULL GROUP BY 1, 2
