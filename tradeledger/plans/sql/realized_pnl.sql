SELECT account_id, origin, seq, leg_rank, ts, coin, realized_pnl FROM transaction_ledger
