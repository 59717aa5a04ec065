SELECT account_id, origin, seq, leg_rank, ts, coin,
    last_value(buy_price IGNORE NULLS) OVER so_far AS buy_price,
    last_value(sell_price IGNORE NULLS) OVER so_far AS sell_price
FROM numbered_ledger
WINDOW so_far AS (PARTITION BY account_id, coin ORDER BY leg_no)
