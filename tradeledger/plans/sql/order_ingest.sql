WITH typed AS (
    SELECT *,
        list_transform([order_amount, avg_trading_price, filled, total], lambda cell: {
            'cell': cell,
            'value': CASE
                WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(TRY_CAST(cell AS DOUBLE))
                THEN TRY_CAST(cell AS DOUBLE) END
        }) AS numbers
    FROM (SELECT DISTINCT ON (line_id) * FROM order_exports)
)
SELECT line_id, account_id, landed_at,
    CASE WHEN strftime(try_strptime(date_utc, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = date_utc
        THEN try_strptime(date_utc, '%Y-%m-%d %H:%M:%S') END AS ts,
    nullif(pair, '') AS pair, nullif(side, '') AS side,
    numbers[1].value AS qty, numbers[2].value AS price, numbers[3].value AS filled, numbers[4].value AS total,
    nullif(status, '') AS status,
    len(list_filter(numbers, lambda n: n.value IS NULL AND trim(n.cell, ' ') NOT IN ('', 'NaN'))) > 0
        AS bad_number
FROM typed
