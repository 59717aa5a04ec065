WITH entered AS (
    SELECT account_id, entry_id, try_strptime(date_text, '%d/%m/%Y %H:%M:%S') AS ts, pair, coin, quote, side,
        CASE WHEN isfinite(qty) THEN qty END AS qty, CASE WHEN isfinite(price) THEN price END AS price,
        CASE WHEN isfinite(filled) THEN filled END AS filled, CASE WHEN isfinite(total) THEN total END AS total
    FROM manual_trades
    WHERE coin IS NOT NULL AND quote IS NOT NULL
        AND strftime(try_strptime(date_text, '%d/%m/%Y %H:%M:%S'), '%d/%m/%Y %H:%M:%S') = date_text
)
SELECT account_id, 'export' AS origin, line_id AS seq, ts, pair, coin, quote, side, qty, price, filled, total
FROM executed_trades
UNION ALL
SELECT account_id, 'manual', entry_id, ts, pair, coin, quote, side, qty, price, filled,
    coalesce(total, round_even(qty * price, 5))
FROM entered
