SELECT CAST(date_trunc('month', created_at_ts) AS DATE) AS month, count(*) AS transfers,
       count(*) FILTER (WHERE dispute_status_norm = 'raised') AS raised, count(*) FILTER (WHERE dispute_status_norm = 'resolved') AS resolved,
       count(*) FILTER (WHERE dispute_status_norm = 'none') AS none_status, count(*) FILTER (WHERE dispute_status_norm IS NULL) AS unknown_status,
       CAST(count(*) FILTER (WHERE dispute_status_norm IN ('raised', 'resolved')) AS DOUBLE) / count(*) AS dispute_rate
FROM stg_p2p_transactions_unique WHERE created_at_ts IS NOT NULL GROUP BY 1
