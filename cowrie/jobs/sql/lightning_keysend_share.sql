SELECT CAST(date_trunc('month', created_ts) AS DATE) AS month, count(*) AS settled,
       count(*) FILTER (WHERE is_keysend_bool) AS keysend, count(*) FILTER (WHERE is_keysend_bool IS NULL) AS unknown_flag,
       CASE WHEN count(*) - count(*) FILTER (WHERE is_keysend_bool IS NULL) > 0
            THEN CAST(count(*) FILTER (WHERE is_keysend_bool) AS DOUBLE) / (count(*) - count(*) FILTER (WHERE is_keysend_bool IS NULL)) END AS keysend_share
FROM stg_lightning_txn_unique WHERE status_norm = 'settled' AND created_ts IS NOT NULL GROUP BY 1
