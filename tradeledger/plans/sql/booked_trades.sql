SELECT account_id, origin, seq, ts,
    CASE WHEN new_coin IS NULL THEN pair ELSE new_coin || quote END AS pair,
    coalesce(new_coin, coin) AS coin, quote, side,
    qty / coalesce(ratio, 1) AS qty, price * coalesce(ratio, 1) AS price,
    filled / coalesce(ratio, 1) AS filled, total
FROM append_manual_trades AS trade
LEFT JOIN swap_rules ON trade.coin = old_coin AND ratio > 0 AND isfinite(ratio)
