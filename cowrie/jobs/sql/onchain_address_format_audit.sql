WITH kinds AS (
    SELECT currency_norm,
           CASE WHEN from_address IS NULL THEN 'null' WHEN from_address = '' THEN 'blank'
                WHEN regexp_full_match(from_address, '0x[0-9a-fA-F]{40}') THEN 'evm'
                WHEN regexp_full_match(from_address, '(bc1|tb1)[0-9a-z]{8,87}') THEN 'bitcoin_segwit'
                WHEN regexp_full_match(from_address, '[13][1-9A-HJ-NP-Za-km-z]{25,34}') THEN 'bitcoin_legacy'
                ELSE 'other' END AS from_kind,
           CASE WHEN to_address IS NULL THEN 'null' WHEN to_address = '' THEN 'blank'
                WHEN regexp_full_match(to_address, '0x[0-9a-fA-F]{40}') THEN 'evm'
                WHEN regexp_full_match(to_address, '(bc1|tb1)[0-9a-z]{8,87}') THEN 'bitcoin_segwit'
                WHEN regexp_full_match(to_address, '[13][1-9A-HJ-NP-Za-km-z]{25,34}') THEN 'bitcoin_legacy'
                ELSE 'other' END AS to_kind
    FROM stg_onchain_txn
)
SELECT currency_norm, from_kind, to_kind, count(*) AS txns,
       coalesce((currency_norm = 'BTC' AND (from_kind = 'evm' OR to_kind = 'evm'))
                OR (currency_norm IN ('ETH', 'USDT', 'USDC')
                    AND (from_kind IN ('bitcoin_segwit', 'bitcoin_legacy') OR to_kind IN ('bitcoin_segwit', 'bitcoin_legacy'))), false) AS mismatch
FROM kinds GROUP BY 1, 2, 3
