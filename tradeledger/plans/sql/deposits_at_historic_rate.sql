WITH rates AS (
    SELECT snapshot_ts AS rate_ts, arg_max(price, fetch_id) AS historic_rate
    FROM spot_prices
    WHERE pair = 'EURUSDT'
    GROUP BY snapshot_ts
)
SELECT *, eur_amount * historic_rate AS historic_usdt
FROM deposit_conversion
ASOF LEFT JOIN rates ON ts >= rate_ts
