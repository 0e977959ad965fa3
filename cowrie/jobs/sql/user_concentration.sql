WITH counts AS (
    SELECT 'lightning' AS channel, user_id AS user_ref, count(*) AS n_rows FROM stg_lightning_txn GROUP BY user_id
    UNION ALL SELECT 'onchain', user_id, count(*) FROM stg_onchain_txn GROUP BY user_id
    UNION ALL SELECT 'p2p', sender_id, count(*) FROM stg_p2p_transactions GROUP BY sender_id
    UNION ALL SELECT 'vas', user_id, count(*) FROM stg_vas_transaction GROUP BY user_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY n_rows DESC, user_ref ASC NULLS LAST) AS rnk,
           sum(n_rows) OVER (PARTITION BY channel) AS total
    FROM counts
)
SELECT channel, CAST(rnk AS INTEGER) AS rank, user_ref, n_rows, CAST(n_rows AS DOUBLE) / total AS share
FROM ranked WHERE rnk <= 5
