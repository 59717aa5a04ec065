SELECT account_id, origin, seq, leg_rank, ts, pair, side, coin, qty, price, quote, usd_unit_price, usd_total,
    CASE side WHEN 'BUY' THEN roll_avg_price END AS roll_avg_buy_price,
    CASE side WHEN 'BUY' THEN roll_qty END AS roll_buy_qty,
    CASE side WHEN 'BUY' THEN first_ts END AS first_buy_ts,
    CASE side WHEN 'BUY' THEN last_ts END AS last_buy_ts,
    CASE side WHEN 'SELL' THEN roll_avg_price END AS roll_avg_sell_price,
    CASE side WHEN 'SELL' THEN roll_qty END AS roll_sell_qty,
    CASE side WHEN 'SELL' THEN first_ts END AS first_sell_ts,
    CASE side WHEN 'SELL' THEN last_ts END AS last_sell_ts
FROM rolling_metrics
