SELECT account_id, origin, seq, leg_rank, leg.ts, price_coin, date_diff('second', leg.ts, near.ts) AS offset_s,
    near.usd_price * CASE leg_rank WHEN 1 THEN price ELSE 1 END AS est_unit_price,
    qty * est_unit_price AS est_total
FROM legs_needing_prices AS leg
LEFT JOIN (SELECT * FROM price_table_load WHERE state = 'priced') AS near
    ON near.coin = price_coin AND near.ts BETWEEN leg.ts - INTERVAL 1 HOUR AND leg.ts + INTERVAL 1 HOUR
WHERE coalesce(leg.state, '') <> 'priced'
QUALIFY row_number() OVER (PARTITION BY origin, seq, leg_rank ORDER BY abs(offset_s), offset_s) = 1
