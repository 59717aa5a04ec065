WITH lines AS (
    SELECT try_strptime(date_utc, '%Y-%m-%d %H:%M:%S') AS ts, transaction_coin AS coin,
        CASE WHEN regexp_full_match(usd_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(usd_price AS DOUBLE)) THEN TRY_CAST(usd_price AS DOUBLE) END AS price
    FROM price_history
    WHERE strftime(try_strptime(date_utc, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = date_utc
        AND transaction_coin <> ''
)
SELECT ts, coin, CASE count(DISTINCT price) WHEN 1 THEN max(price) END AS usd_price,
    CASE count(DISTINCT price) WHEN 0 THEN 'pending' WHEN 1 THEN 'priced' ELSE 'conflict' END AS state,
    count(*) AS n_lines, count(DISTINCT price) AS n_prices
FROM lines
GROUP BY ts, coin
