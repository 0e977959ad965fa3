WITH ledger AS (
    SELECT 'lightning' AS channel, lightning_id AS txn_key, user_id, created_ts AS created_at, status_norm AS status, 'BTC' AS currency,
           coalesce(amount_btc_num, CAST(CAST(amount_sats_int AS DECIMAL(20,0)) * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(38,18))) AS amount
    FROM stg_lightning_txn_current
    UNION ALL
    SELECT 'onchain', transaction_id, user_id, created_at_ts, status_norm, currency_norm, amount_num
    FROM stg_onchain_txn_current WHERE network_norm IS DISTINCT FROM 'testnet'
    UNION ALL SELECT 'p2p', txn_id, sender_id, created_at_ts, status_norm, currency_norm, amount_num FROM stg_p2p_transactions_current
    UNION ALL SELECT 'vas', vas_id, user_id, created_at_ts, status_norm, currency_norm, amount_num FROM stg_vas_transaction_current
), price AS (
    SELECT currency_norm AS currency, CAST(created_at_ts AS DATE) AS day, CAST(usd_value_num AS DOUBLE) / CAST(amount_num AS DOUBLE) AS price
    FROM stg_onchain_txn_current
    WHERE status_norm = 'completed' AND network_norm IS DISTINCT FROM 'testnet' AND currency_norm IN ('BTC', 'ETH')
      AND amount_num > 0 AND usd_value_num > 0
    UNION ALL
    SELECT 'NGN', CAST(created_at_ts AS DATE), CAST(exchange_rate_num AS DOUBLE) FROM stg_p2p_transactions_current WHERE exchange_rate_num > 1
), dated AS (
    SELECT *, CASE WHEN currency = 'NAIRA' THEN 'NGN' ELSE currency END AS unit, CAST(created_at AS DATE) AS day FROM ledger
), rate AS (
    SELECT d.unit, d.day, CASE WHEN d.unit = 'NGN' THEN 1 / median(p.price) ELSE median(p.price) END AS rate
    FROM (SELECT DISTINCT unit, day FROM dated) d JOIN price p ON p.currency = d.unit AND p.day BETWEEN d.day - 6 AND d.day
    GROUP BY d.unit, d.day
), rated AS (
    SELECT d.*, CASE WHEN d.unit IN ('USD', 'USDT', 'USDC') THEN 1.0::DOUBLE ELSE r.rate END AS usd_rate
    FROM dated d LEFT JOIN rate r ON r.unit = d.unit AND r.day = d.day
)
SELECT channel, txn_key, user_id, created_at,
       CASE WHEN status IS NULL THEN NULL
            WHEN status IN ('settled', 'completed', 'success') THEN 'success'
            WHEN status = 'failed' OR (channel = 'p2p' AND status = 'cancelled') THEN 'failed'
            WHEN status = 'pending' THEN 'pending' ELSE 'other' END AS status_group,
       unit AS currency, amount, usd_rate, CAST(amount AS DOUBLE) * usd_rate AS amount_usd
FROM rated
