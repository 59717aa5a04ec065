SELECT page_id, row_no, symbol, usd_price, snapshot_ts AS ticker_ts, current_price AS ticker_price,
    usd_price / current_price AS price_ratio,
    CASE WHEN ticker_ts IS NULL THEN 'unmatched'
        WHEN price_ratio BETWEEN 0.9 AND 1.1 THEN 'agrees' ELSE 'differs' END AS verdict
FROM listing_prices
LEFT JOIN (SELECT * FROM ticker_snapshot_export WHERE current_price > 0)
    ON pair = symbol || 'USDT' AND snapshot_ts BETWEEN fetched_at - INTERVAL 24 HOUR AND fetched_at
WHERE usd_price > 0
QUALIFY row_number() OVER (PARTITION BY page_id, row_no ORDER BY snapshot_ts DESC, snapshot_id DESC) = 1
