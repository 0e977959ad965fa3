SELECT * FROM fact_lightning_txn
