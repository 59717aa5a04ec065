SELECT * EXCLUDE (report_date)
FROM daily_market_prices
WHERE report_date = (SELECT max(report_date) FROM daily_market_prices)
