SELECT account_id, origin, seq, leg_rank, ts, coin, pair, quote, side, qty, price, usd_unit_price, usd_total,
    buy_qty, buy_price, buy_amount, sell_qty, sell_price, sell_amount
FROM numbered_ledger
