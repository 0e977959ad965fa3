WITH ledger AS (
    SELECT 'lightning' AS channel, lightning_id AS txn_key, user_id, CAST(NULL AS VARCHAR) AS counterparty, amount_btc AS amount, 'BTC' AS currency, status, created_ts AS created_at FROM fact_lightning_txn
    UNION ALL SELECT 'onchain', transaction_id, user_id, NULL, amount, currency, status, created_date FROM fact_onchain_txn
    UNION ALL SELECT 'p2p', txn_id, sender_id, receiver_id, amount, currency, status, created_at FROM fact_p2p_txn
    UNION ALL SELECT 'vas', vas_id, user_id, NULL, amount, currency, status, created_at FROM fact_vas_txn
)
SELECT channel, txn_key, user_id, counterparty, amount, currency, status,
       CASE WHEN status IS NULL THEN NULL
            WHEN status IN ('settled', 'completed', 'success') THEN 'success'
            WHEN status = 'failed' OR (channel = 'p2p' AND status = 'cancelled') THEN 'failed'
            WHEN status = 'pending' THEN 'pending' ELSE 'other' END AS status_group,
       created_at
FROM ledger
