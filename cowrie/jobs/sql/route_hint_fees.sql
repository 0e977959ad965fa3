WITH hints AS (
    SELECT lightning_id, unnest(from_json(route_hints, '[{"node":"VARCHAR","chan":"VARCHAR","fee_ppm":"BIGINT"}]')) AS h
    FROM stg_lightning_txn_unique
    WHERE route_hints IS NOT NULL AND json_valid(route_hints) AND json_type(route_hints) = 'ARRAY'
)
SELECT h.node AS node, count(*) AS hints, count(DISTINCT lightning_id) AS payments, count(DISTINCT h.chan) AS channels,
       min(h.fee_ppm) AS min_fee_ppm, avg(h.fee_ppm) AS avg_fee_ppm, max(h.fee_ppm) AS max_fee_ppm
FROM hints WHERE h.node IS NOT NULL GROUP BY h.node
