SELECT * FROM stg_onchain_txn
