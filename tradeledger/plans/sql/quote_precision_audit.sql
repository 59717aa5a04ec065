WITH errors AS (
    SELECT kept.coin, ts, 100 * abs(answer.usd_price - kept.usd_price) / kept.usd_price AS error_pct
    FROM price_table_load AS kept
    JOIN historical_quotes AS answer ON answer.coin = kept.coin AND epoch_s = epoch(ts)
    WHERE kept.usd_price > 0 AND answer.usd_price IS NOT NULL
)
SELECT coin, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_keys, avg(error_pct) AS mean_error_pct,
    quantile_cont(error_pct, 0.5) AS median_error_pct, quantile_cont(error_pct, 0.95) AS p95_error_pct,
    max(error_pct) AS max_error_pct
FROM errors
GROUP BY coin, month_start
