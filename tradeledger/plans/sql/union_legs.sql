SELECT *, leg_rank = 2 AS is_mirror FROM trade_legs
