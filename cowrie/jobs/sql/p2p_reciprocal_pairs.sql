WITH d AS (
    SELECT sender_id, receiver_id, count(*) AS n, sum(amount_num) FILTER (WHERE currency_norm = 'NGN') AS ngn
    FROM stg_p2p_transactions_unique
    WHERE status_norm = 'completed' AND sender_id IS NOT NULL AND receiver_id IS NOT NULL
      AND sender_id <> '' AND receiver_id <> '' AND sender_id <> receiver_id
    GROUP BY 1, 2
)
SELECT a.sender_id AS user_a, a.receiver_id AS user_b, a.n AS a_to_b, b.n AS b_to_a, a.ngn AS ngn_a_to_b, b.ngn AS ngn_b_to_a
FROM d AS a JOIN d AS b ON a.sender_id = b.receiver_id AND a.receiver_id = b.sender_id
WHERE a.sender_id < a.receiver_id
