SELECT sender_country, receiver_country, currency, count(*) AS transfers, sum(amount) AS volume, sum(fee) AS fees
FROM fact_p2p_txn WHERE status = 'completed' GROUP BY sender_country, receiver_country, currency
