WITH dates AS (
    SELECT report_date, lag(report_date) OVER (ORDER BY report_date) AS previous_date
    FROM (SELECT DISTINCT report_date FROM daily_closing_tickers)
), compared AS (
    SELECT today.account_id, today.report_date, previous_date,
        coalesce(today.current_price, 0) <= 0
            OR (earlier.coin IS NOT NULL AND coalesce(earlier.current_price, 0) <= 0) AS skipped,
        coalesce(earlier.position * (today.current_price - earlier.current_price), 0) AS by_price,
        (coalesce(today.position, 0) - coalesce(earlier.position, 0)) * today.current_price AS by_trades
    FROM report_history_backfill AS today
    JOIN dates ON dates.report_date = today.report_date AND previous_date IS NOT NULL
    LEFT JOIN report_history_backfill AS earlier
        ON earlier.report_date = previous_date AND earlier.account_id = today.account_id
        AND earlier.coin = today.coin
)
SELECT account_id, report_date, previous_date,
    count(*) FILTER (NOT skipped) AS n_coins, count(*) FILTER (skipped) AS n_skipped,
    coalesce(sum(by_price) FILTER (NOT skipped), 0) AS price_effect,
    coalesce(sum(by_trades) FILTER (NOT skipped), 0) AS trade_effect
FROM compared
GROUP BY account_id, report_date, previous_date
