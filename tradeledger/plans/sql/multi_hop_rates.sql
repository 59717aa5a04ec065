WITH RECURSIVE pairs AS (
    SELECT snapshot_id, current_price,
        regexp_extract(pair, '(EUR|USD|USDT|BTC|ETH|BNB|USDC|VXUSD|ZLM|ORV)$') AS counter,
        pair[:length(pair) - length(counter)] AS base
    FROM ticker_snapshot_export
    WHERE current_price > 0 AND counter <> '' AND base <> ''
), links AS (
    SELECT snapshot_id, base AS coin, counter AS via, current_price AS rate, 0 AS preference FROM pairs
    UNION ALL
    SELECT snapshot_id, counter, base, 1 / current_price, 1 FROM pairs
), reached (snapshot_id, coin, usdt_price, n_hops, via) USING KEY (snapshot_id, coin) AS (
    SELECT DISTINCT snapshot_id, 'USDT', 1::DOUBLE, 0, NULL::VARCHAR FROM links
    UNION ALL
    SELECT links.snapshot_id, links.coin, usdt_price * rate, n_hops + 1, links.via
    FROM links
    JOIN reached ON reached.snapshot_id = links.snapshot_id AND reached.coin = links.via
    ANTI JOIN recurring.reached AS known ON known.snapshot_id = links.snapshot_id AND known.coin = links.coin
    QUALIFY row_number() OVER (PARTITION BY links.snapshot_id, links.coin ORDER BY links.via, preference) = 1
)
SELECT * FROM reached
