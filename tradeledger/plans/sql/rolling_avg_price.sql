SELECT account_id, origin, seq, leg_rank, ts, coin, side, roll_avg_price FROM rolling_metrics
