WITH checked AS (
    SELECT 'market_prices' AS table_name, NULL AS account_id, current_price AS amount FROM market_prices
    UNION ALL SELECT 'deposit_conversion', account_id, usdt_amount FROM deposit_conversion
    UNION ALL SELECT 'transaction_ledger', account_id, realized_pnl FROM transaction_ledger
    UNION ALL SELECT 'portfolio_summary', account_id, market_value FROM portfolio_summary
    UNION ALL SELECT 'active_holdings', account_id, market_value FROM active_holdings
), tables AS (
    SELECT unnest(['market_prices', 'deposit_conversion', 'transaction_ledger', 'portfolio_summary',
        'active_holdings']) AS table_name
)
SELECT (SELECT max(report_date) FROM daily_closing_tickers) AS report_date, tables.table_name,
    count(checked.table_name) AS n_rows, count(DISTINCT account_id) AS n_accounts,
    coalesce(sum(abs(amount)), 0) AS control_total
FROM tables
LEFT JOIN checked ON checked.table_name = tables.table_name
GROUP BY tables.table_name
