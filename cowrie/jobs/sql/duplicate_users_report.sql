WITH users AS (SELECT user_id, count(*) AS copies, count(DISTINCT stg_user) AS distinct_versions FROM stg_user GROUP BY user_id HAVING count(*) > 1),
extra AS (
    SELECT t.user_id, count(*) * (u.copies - 1) AS e FROM stg_lightning_txn AS t JOIN users AS u ON t.user_id = u.user_id GROUP BY t.user_id, u.copies
    UNION ALL SELECT t.user_id, count(*) * (u.copies - 1) FROM stg_onchain_txn AS t JOIN users AS u ON t.user_id = u.user_id GROUP BY t.user_id, u.copies
    UNION ALL SELECT t.user_id, count(*) * (u.copies - 1) FROM stg_vas_transaction AS t JOIN users AS u ON t.user_id = u.user_id GROUP BY t.user_id, u.copies
    UNION ALL
    SELECT p.sender_id, coalesce(s.copies, 1) * coalesce(r.copies, 1) - 1
    FROM stg_p2p_transactions AS p LEFT JOIN users AS s ON p.sender_id = s.user_id LEFT JOIN users AS r ON p.receiver_id = r.user_id
    WHERE s.copies IS NOT NULL
    UNION ALL
    SELECT p.receiver_id, coalesce(s.copies, 1) * coalesce(r.copies, 1) - 1
    FROM stg_p2p_transactions AS p LEFT JOIN users AS s ON p.sender_id = s.user_id LEFT JOIN users AS r ON p.receiver_id = r.user_id
    WHERE r.copies IS NOT NULL AND p.receiver_id IS DISTINCT FROM p.sender_id
)
SELECT u.user_id, u.copies, u.distinct_versions, CAST(coalesce(sum(e.e), 0) AS BIGINT) AS fact_rows_added
FROM users AS u LEFT JOIN extra AS e ON e.user_id = u.user_id
GROUP BY u.user_id, u.copies, u.distinct_versions
