SELECT *, row_number() OVER (ORDER BY ts, leg_rank, origin DESC, seq) AS leg_no
FROM trade_legs
