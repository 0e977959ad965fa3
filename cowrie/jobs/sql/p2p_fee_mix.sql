SELECT fee_bearer_norm, payment_method_norm, count(*) AS transfers, sum(fee_num) AS fee_total,
       count(*) FILTER (WHERE fee_num = 0) AS zero_fee
FROM stg_p2p_transactions_unique GROUP BY 1, 2
