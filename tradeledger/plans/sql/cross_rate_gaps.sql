WITH priced AS (
    SELECT * FROM ticker_snapshot_export WHERE current_price > 0
), triangles AS (
    SELECT leg.coin, leg.quote AS via, leg.snapshot_ts::DATE AS price_date,
        100 * abs(leg.current_price * bridge.current_price - listed.current_price) / listed.current_price AS gap
    FROM priced AS leg
    JOIN priced AS listed ON listed.snapshot_id = leg.snapshot_id AND listed.pair = leg.coin || 'USDT'
    JOIN priced AS bridge ON bridge.snapshot_id = leg.snapshot_id AND bridge.pair = leg.quote || 'USDT'
    WHERE leg.quote <> 'USDT'
)
SELECT coin, via, price_date, count(*) AS n_snapshots, avg(gap) AS mean_gap_pct, max(gap) AS max_gap_pct
FROM triangles
GROUP BY coin, via, price_date
