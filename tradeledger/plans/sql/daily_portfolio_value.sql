WITH days AS (
    SELECT account_id, report_date, count(*) FILTER (market_value >= 1) AS n_holdings,
        count(*) FILTER (position > 0 AND (current_price IS NULL OR current_price = 0)) AS n_unvalued,
        coalesce(sum(market_value) FILTER (market_value >= 1), 0) AS total_value
    FROM report_history_backfill
    GROUP BY account_id, report_date
)
SELECT *, max(total_value) OVER (PARTITION BY account_id ORDER BY report_date) AS peak_value,
    100 * (peak_value - total_value) / nullif(peak_value, 0) AS drawdown_pct
FROM days
