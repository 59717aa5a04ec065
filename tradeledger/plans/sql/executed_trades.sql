SELECT line_id, account_id, ts, pair, coin, quote, side, qty, price, filled, total
FROM split_pairs
WHERE status = 'Filled' AND ts IS NOT NULL AND coalesce(filled, 1) <> 0
    AND quote IS NOT NULL AND coin <> 'EUR' AND NOT bad_number
