SELECT snapshot_id, pair, coin, quote, current_price, change_24h_pct,
    change_24h_pct AS compound_change_pct, false AS is_derived
FROM ticker_snapshot_export
UNION ALL
SELECT a.snapshot_id, route.coin || route.quote, route.coin, route.quote, a.current_price * b.current_price,
    a.change_24h_pct * b.change_24h_pct,
    a.change_24h_pct + b.change_24h_pct + a.change_24h_pct * b.change_24h_pct / 100, true
FROM cross_routes AS route
JOIN ticker_snapshot_export AS a ON a.pair = route.coin || route.via
JOIN ticker_snapshot_export AS b ON b.pair = route.via || route.quote AND b.snapshot_id = a.snapshot_id
ANTI JOIN ticker_snapshot_export AS listed
    ON listed.pair = route.coin || route.quote AND listed.snapshot_id = a.snapshot_id
QUALIFY row_number() OVER (PARTITION BY a.snapshot_id, route.coin || route.quote ORDER BY via, route.coin) = 1
