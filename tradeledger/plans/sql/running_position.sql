SELECT account_id, origin, seq, leg_rank, ts, coin, position FROM transaction_ledger
