SELECT account_id, origin, seq, leg_rank, ts, coin, side, first_ts, last_ts FROM rolling_metrics
