WITH transfer AS (
    SELECT row_number() OVER () AS n, sender_id, receiver_id, amount_num AS amount, created_at_ts AS at
    FROM stg_p2p_transactions_current
    WHERE status_norm = 'completed' AND currency_norm = 'NGN' AND amount_num > 0 AND created_at_ts IS NOT NULL
      AND sender_id <> '' AND receiver_id <> '' AND sender_id <> receiver_id
), answer AS (
    SELECT r.receiver_id AS user_id, r.n, r.amount, coalesce(sum(s.amount), 0) * 10 >= r.amount * 9 AS passed
    FROM transfer AS r LEFT JOIN transfer AS s
      ON s.sender_id = r.receiver_id AND s.at > r.at AND s.at <= r.at + INTERVAL 72 HOUR
    GROUP BY r.receiver_id, r.n, r.amount
)
SELECT user_id, count(*) AS received, CAST(sum(amount) AS DECIMAL(38,18)) AS received_ngn,
       count(*) FILTER (WHERE passed) AS passed_on,
       CAST(coalesce(sum(amount) FILTER (WHERE passed), 0) AS DECIMAL(38,18)) AS passed_on_ngn
FROM answer GROUP BY user_id
