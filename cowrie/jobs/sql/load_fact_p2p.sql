SELECT * FROM fact_p2p_txn
