SELECT account_id, coin, position, avg_buy_price, current_price, change_24h_pct FROM valued_holdings
