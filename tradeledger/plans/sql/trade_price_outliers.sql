SELECT line_id, account_id, ts, pair, price, median(price) OVER month AS median_price,
    price / median_price AS price_ratio, count(*) OVER month AS n_trades
FROM executed_trades
WHERE price > 0
WINDOW month AS (PARTITION BY pair, date_trunc('month', ts))
QUALIFY n_trades >= 5 AND (price > 2 * median_price OR price < median_price / 2)
