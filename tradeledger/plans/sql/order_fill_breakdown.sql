WITH lines AS (
    SELECT *, concat(date_utc, status) = '' AS is_detail, try_strptime(pair, '%Y-%m-%d %H:%M:%S') AS fill_ts,
        max(CASE WHEN concat(date_utc, status) <> '' THEN line_id END)
            OVER (PARTITION BY account_id, landed_at ORDER BY line_id) AS order_line_id,
        list_transform([order_price, order_amount, regexp_extract(avg_trading_price, '[^ ]+')], lambda cell: CASE
            WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(cell AS DOUBLE))
            THEN TRY_CAST(cell AS DOUBLE) END) AS numbers
    FROM (SELECT DISTINCT ON (line_id) * FROM order_exports)
), sums AS (
    SELECT order_line_id AS line_id, count(*) AS n_fills, max(fill_ts) AS last_fill_ts,
        sum(numbers[1]) AS fill_qty, sum(numbers[2]) AS fill_total, sum(numbers[3]) AS fee_total
    FROM lines
    WHERE is_detail AND strftime(fill_ts, '%Y-%m-%d %H:%M:%S') = pair
    GROUP BY order_line_id
)
SELECT line_id, account_id, ts, pair, filled, n_fills, last_fill_ts, fill_qty, fill_total, fee_total,
    coalesce(abs(fill_qty - filled) <= 0.0001 * abs(filled), false) AS is_reconciled
FROM order_ingest
JOIN sums USING (line_id)
