SELECT * EXCLUDE (realized_pnl, avg_sell_price, n_buys, n_sells) FROM valued_holdings
