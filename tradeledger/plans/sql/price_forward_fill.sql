SELECT wanted.ts, wanted.coin, wanted.usd_price, known.usd_price AS filled_price, known.ts AS source_ts,
    date_diff('second', known.ts, wanted.ts) AS age_s
FROM price_table_load AS wanted
ASOF LEFT JOIN (SELECT * FROM price_table_load WHERE usd_price IS NOT NULL) AS known
    ON known.coin = wanted.coin AND wanted.ts >= known.ts
