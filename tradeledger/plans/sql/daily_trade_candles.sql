SELECT pair, ts::DATE AS trade_date, count(*) AS n_trades, count(DISTINCT account_id) AS n_accounts,
    first(price ORDER BY ts, line_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY ts, line_id) AS close_price,
    sum(qty) AS volume, coalesce(sum(qty) FILTER (side = 'BUY'), 0) AS buy_volume, sum(qty * price) / volume AS vwap
FROM executed_trades
WHERE qty > 0 AND price > 0
GROUP BY pair, trade_date
