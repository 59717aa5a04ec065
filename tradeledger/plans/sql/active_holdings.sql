SELECT * FROM portfolio_summary WHERE market_value >= 1
