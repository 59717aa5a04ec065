SELECT account_id, origin, seq, leg_rank, ts, pair, side, coin, qty, price, quote, usd_unit_price, usd_total,
    last_value(COLUMNS('.*_(?:buy|sell)_.*') IGNORE NULLS)
        OVER (PARTITION BY account_id, coin ORDER BY ts, side, leg_rank, origin DESC, seq) AS "\0"
FROM merge_side_metrics
