SELECT *, (SELECT max(report_date) FROM daily_closing_tickers) AS report_date FROM portfolio_summary
