WITH keys AS (
    SELECT ts, coin FROM price_table_load
    UNION
    SELECT ts, price_coin FROM legs_needing_prices
)
SELECT keys.ts, keys.coin,
    CASE WHEN state IN ('priced', 'conflict') THEN kept.usd_price ELSE answer.usd_price END AS usd_price,
    CASE WHEN state = 'priced' THEN 'kept' WHEN state = 'conflict' THEN 'conflict'
        WHEN answer.usd_price IS NULL THEN 'pending'
        WHEN state = 'pending' THEN 'updated' ELSE 'inserted' END AS action
FROM keys
LEFT JOIN price_table_load AS kept ON kept.ts = keys.ts AND kept.coin = keys.coin
LEFT JOIN historical_quotes AS answer ON answer.epoch_s = epoch(keys.ts) AND answer.coin = keys.coin
