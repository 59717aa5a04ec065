SELECT account_id, origin, seq, leg_rank, ts, coin, side, roll_qty FROM rolling_metrics
