SELECT * FROM fact_vas_txn
