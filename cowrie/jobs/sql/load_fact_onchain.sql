SELECT * FROM fact_onchain_txn
