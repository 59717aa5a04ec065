WITH months AS (
    SELECT account_id, coin,
        unnest(generate_series(date_trunc('month', first_ts), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM activity_dates
)
SELECT account_id, coin, month_start, count(*) FILTER (ts >= month_start) AS n_legs,
    arg_max_null(position, leg_no) AS position, arg_max_null(avg_buy_price, leg_no) AS avg_buy_price,
    arg_max_null(realized_pnl, leg_no) AS realized_pnl
FROM months
JOIN numbered_ledger USING (account_id, coin)
WHERE ts < month_start + INTERVAL 1 MONTH
GROUP BY account_id, coin, month_start
