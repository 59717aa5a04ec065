SELECT account_id, origin, seq, leg_rank, ts, coin, avg_buy_price, avg_sell_price FROM transaction_ledger
