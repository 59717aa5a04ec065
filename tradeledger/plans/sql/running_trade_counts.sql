SELECT account_id, origin, seq, leg_rank, ts, coin, n_buys, n_sells FROM transaction_ledger
