SELECT account_id, origin, seq, 2 AS leg_rank, trade.ts - INTERVAL 1 SECOND AS ts,
    trade.quote || 'USDT' AS pair, trade.quote AS coin, 'USDT' AS quote,
    CASE WHEN side = 'SELL' THEN 'BUY' ELSE 'SELL' END AS side,
    total AS qty, usd_price AS price, usd_price AS usd_unit_price, total * usd_price AS usd_total
FROM booked_trades AS trade
LEFT JOIN price_table_load AS known ON known.ts = trade.ts - INTERVAL 1 SECOND AND known.coin = trade.quote
WHERE trade.quote <> 'USDT'
