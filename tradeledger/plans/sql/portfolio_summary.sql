SELECT account_id, coin, unrealized_pnl, unrealized_pct, realized_pnl, current_price, change_24h_pct,
    avg_buy_price, avg_sell_price, position, n_buys, n_sells, first_ts, last_ts, market_value, cost_basis,
    row_number() OVER (PARTITION BY account_id ORDER BY market_value DESC NULLS LAST, coin)::INT AS value_rank
FROM activity_dates
LEFT JOIN valued_holdings USING (account_id, coin)
