WITH ticks AS (
    SELECT snapshot_ts, arg_max(price, fetch_id) AS benchmark_price
    FROM spot_prices
    WHERE pair = 'BTCUSDT'
    GROUP BY snapshot_ts
), used AS (
    SELECT account_id, CASE side WHEN 'BUY' THEN 1 ELSE -1 END AS sign, qty, usd_total, current_price, benchmark_price,
        coalesce(benchmark_price IS NOT NULL AND usd_total IS NOT NULL AND current_price > 0, false) AS counts
    FROM trade_legs AS leg
    ASOF LEFT JOIN ticks ON leg.ts >= ticks.snapshot_ts
    LEFT JOIN market_prices AS listed ON listed.pair = leg.coin || 'USDT'
    WHERE side IN ('BUY', 'SELL') AND leg.coin NOT IN ('EUR', 'USD', 'USDT', 'USDC')
)
SELECT account_id, count(*) FILTER (counts) AS n_legs, count(*) FILTER (NOT counts) AS n_skipped,
    coalesce(sum(sign * usd_total) FILTER (counts), 0) AS net_invested,
    coalesce(sum(sign * qty * current_price) FILTER (counts), 0) AS actual_value,
    coalesce(sum(sign * usd_total / benchmark_price) FILTER (counts), 0) AS benchmark_qty,
    benchmark_qty * any_value(price_now) AS benchmark_value, actual_value - benchmark_value AS excess_gain
FROM used, (SELECT max(current_price) AS price_now FROM market_prices WHERE pair = 'BTCUSDT' AND current_price > 0)
GROUP BY account_id
