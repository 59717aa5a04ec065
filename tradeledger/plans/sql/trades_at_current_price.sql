SELECT line_id, account_id, ts, coin, side, qty, usd_unit_price,
    spot.price AS current_price, snapshot_ts AS priced_at,
    qty * spot.price AS current_value, spot.price / nullif(usd_unit_price, 0) AS price_ratio
FROM valued_trade_history
LEFT JOIN latest_spot_prices AS spot ON spot.pair = coin || 'USDT'
