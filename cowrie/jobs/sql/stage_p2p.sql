SELECT * FROM stg_p2p_transactions
