WITH numbered AS (
    SELECT row_number() OVER () AS rid, user_id, from_address, to_address FROM stg_onchain_txn
), mentions AS (
    SELECT rid, user_id, from_address AS address FROM numbered
    UNION
    SELECT rid, user_id, to_address FROM numbered
)
SELECT address, count(DISTINCT user_id) AS users, count(DISTINCT rid) AS txns
FROM mentions WHERE address IS NOT NULL AND address <> ''
GROUP BY address HAVING count(DISTINCT user_id) >= 2
