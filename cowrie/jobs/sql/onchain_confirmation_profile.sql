SELECT network_norm, status_norm,
       CASE WHEN confirmations IS NULL THEN 'none' WHEN confirmations <= 0 THEN '0' WHEN confirmations <= 5 THEN '1-5'
            WHEN confirmations <= 99 THEN '6-99' ELSE '100+' END AS bucket,
       count(*) AS txns, count(block_number) AS with_block
FROM stg_onchain_txn_unique GROUP BY 1, 2, 3
