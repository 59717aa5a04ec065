SELECT account_id, origin, seq, leg_rank, ts, coin, cum_buy_qty, cum_sell_qty FROM transaction_ledger
