SELECT report_date AS price_date, CASE WHEN change_24h_pct > 0 THEN 'up' ELSE 'down' END AS direction,
    row_number() OVER (PARTITION BY report_date, direction ORDER BY -abs(change_24h_pct), coin)::INT AS move_rank,
    coin, change_24h_pct, current_price
FROM daily_closing_tickers
WHERE quote = 'USDT' AND current_price > 0 AND change_24h_pct <> 0
QUALIFY move_rank <= 10
