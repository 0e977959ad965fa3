WITH movement AS (
    SELECT user_id, CAST(created_ts AS DATE) AS day, txn_direction_norm AS direction,
           abs(coalesce(amount_btc_num, CAST(amount_sats_int AS DECIMAL(38,18)) / 100000000)) AS amount,
           abs(coalesce(CAST(fee_sats_int AS DECIMAL(38,18)), 0) / 100000000) AS fee
    FROM stg_lightning_txn_current WHERE status_norm = 'settled'
    UNION ALL
    SELECT user_id, CAST(created_at_ts AS DATE), txn_type, abs(amount_num), abs(coalesce(fee_num, 0))
    FROM stg_onchain_txn_current
    WHERE status_norm = 'completed' AND currency_norm = 'BTC' AND network_norm IS DISTINCT FROM 'testnet'
), daily AS (
    SELECT user_id, day, count(*) AS movements,
           CAST(sum(CASE WHEN direction IN ('inbound', 'deposit') THEN amount ELSE -amount - fee END) AS DECIMAL(38,18)) AS net_btc
    FROM movement
    WHERE user_id <> '' AND day IS NOT NULL AND amount IS NOT NULL
      AND direction IN ('inbound', 'deposit', 'outbound', 'withdrawal')
    GROUP BY user_id, day
)
SELECT user_id, day, movements, net_btc,
       CAST(sum(net_btc) OVER (PARTITION BY user_id ORDER BY day) AS DECIMAL(38,18)) AS balance_btc
FROM daily
