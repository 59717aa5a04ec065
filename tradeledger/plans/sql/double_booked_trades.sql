SELECT account_id, origin, seq, ts, coin, quote, side, qty, price,
    first_value(origin) OVER in_order AS first_origin, first_value(seq) OVER in_order AS first_seq,
    count(*) OVER same_trade AS n_bookings
FROM append_manual_trades
WHERE side IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL
WINDOW same_trade AS (PARTITION BY account_id, ts, coin, quote, side, qty, price),
    in_order AS (PARTITION BY account_id, ts, coin, quote, side, qty, price ORDER BY origin, seq)
QUALIFY row_number() OVER in_order > 1
