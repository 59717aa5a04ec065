WITH days AS (
    SELECT coin, snapshot_ts::DATE AS price_date, count(*) AS n_snapshots,
        first(current_price ORDER BY snapshot_ts, snapshot_id) AS open_price,
        max(current_price) AS high_price, min(current_price) AS low_price,
        last(current_price ORDER BY snapshot_ts, snapshot_id) AS close_price
    FROM ticker_snapshot_export
    WHERE quote = 'USDT' AND current_price > 0
    GROUP BY coin, price_date
), moves AS (
    SELECT today.*, 100 * (today.close_price / yesterday.close_price - 1) AS return_pct
    FROM days AS today
    LEFT JOIN days AS yesterday ON yesterday.coin = today.coin AND yesterday.price_date = today.price_date - 1
)
SELECT *,
    stddev_samp(return_pct) OVER (PARTITION BY coin ORDER BY price_date RANGE INTERVAL 29 DAY PRECEDING)
        AS volatility_pct
FROM moves
