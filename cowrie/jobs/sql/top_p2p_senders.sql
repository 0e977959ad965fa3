WITH s AS (
    SELECT sender_id, sum(amount_num) AS volume, count(*) AS transfers FROM stg_p2p_transactions_unique
    WHERE status_norm = 'completed' AND currency_norm = 'NGN' AND sender_id IS NOT NULL AND amount_num IS NOT NULL
    GROUP BY sender_id
)
SELECT CAST(row_number() OVER (ORDER BY volume DESC, sender_id ASC) AS INTEGER) AS rank, sender_id, volume, transfers
FROM s ORDER BY volume DESC, sender_id ASC LIMIT 100
