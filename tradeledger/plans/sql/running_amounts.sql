SELECT account_id, origin, seq, leg_rank, ts, coin, cum_buy_amount, cum_sell_amount FROM transaction_ledger
