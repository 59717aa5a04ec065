WITH held AS (
    SELECT report_date, account_id, coin, position, avg_buy_price, realized_pnl
    FROM (SELECT DISTINCT report_date FROM daily_closing_tickers)
    JOIN numbered_ledger ON ts::DATE <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, account_id, coin ORDER BY leg_no DESC) = 1
)
SELECT held.*, current_price, position * current_price AS market_value
FROM held
LEFT JOIN daily_market_prices AS market
    ON market.report_date = held.report_date AND market.pair = held.coin || 'USDT'
