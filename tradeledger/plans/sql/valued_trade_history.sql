SELECT line_id, account_id, line.ts, pair, side, qty, price, line.coin, quote,
    price * CASE WHEN quote IN ('USDT', 'USD') THEN 1 ELSE usd_price END AS usd_unit_price,
    qty * usd_unit_price AS usd_total
FROM split_pairs AS line
LEFT JOIN price_table_load AS known ON known.ts = line.ts AND known.coin = line.quote
WHERE line.ts IS NOT NULL AND coalesce(line.coin, '') <> 'EUR'
