SELECT DISTINCT line_id, raw.account_id,
    CASE WHEN quote IS NULL THEN 'unknown_quote' ELSE 'bad_number' END AS reason,
    raw.date_utc, raw.pair, raw.side, raw.order_amount, raw.avg_trading_price, raw.filled, raw.total
FROM split_pairs AS typed
JOIN order_exports AS raw USING (line_id)
WHERE typed.status = 'Filled' AND ts IS NOT NULL AND coalesce(typed.filled, 1) <> 0
    AND coalesce(coin, '') <> 'EUR' AND line_id NOT IN (SELECT line_id FROM executed_trades)
