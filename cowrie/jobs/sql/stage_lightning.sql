SELECT * FROM stg_lightning_txn
