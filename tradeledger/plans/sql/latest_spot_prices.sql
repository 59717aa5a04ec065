SELECT *
FROM spot_prices
QUALIFY row_number() OVER (PARTITION BY pair ORDER BY snapshot_ts DESC, fetch_id DESC) = 1
