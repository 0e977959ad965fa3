SELECT * FROM stg_vas_transaction
