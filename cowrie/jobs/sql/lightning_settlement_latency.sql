SELECT CAST(date_trunc('month', created_ts) AS DATE) AS month, count(*) AS n,
       avg(epoch_us(settled_at_ts) - epoch_us(created_ts)) / 1000000.0 AS avg_seconds,
       min(CAST(trunc((epoch_us(settled_at_ts) - epoch_us(created_ts)) / 1000000) AS BIGINT)) AS min_seconds,
       max(CAST(trunc((epoch_us(settled_at_ts) - epoch_us(created_ts)) / 1000000) AS BIGINT)) AS max_seconds
FROM stg_lightning_txn_unique
WHERE status_norm = 'settled' AND created_ts IS NOT NULL AND settled_at_ts IS NOT NULL GROUP BY 1
