SELECT account_id, origin, seq, CASE WHEN quote IN ('USDT', 'USD') THEN 0 ELSE 1 END AS leg_rank,
    trade.ts, pair, trade.coin, quote, side, qty, price,
    price * CASE WHEN leg_rank = 0 THEN 1 ELSE usd_price END AS usd_unit_price,
    qty * usd_unit_price AS usd_total
FROM booked_trades AS trade
LEFT JOIN price_table_load AS known ON known.ts = trade.ts AND known.coin = trade.quote
