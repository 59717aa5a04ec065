SELECT account_id, held.coin, realized_pnl, avg_buy_price, avg_sell_price, position, n_buys, n_sells,
    current_price, change_24h_pct,
    position * current_price AS market_value, position * avg_buy_price AS cost_basis,
    market_value - cost_basis AS unrealized_pnl, 100 * unrealized_pnl / nullif(cost_basis, 0) AS unrealized_pct
FROM latest_per_coin AS held
JOIN market_prices AS market ON market.pair = held.coin || 'USDT'
