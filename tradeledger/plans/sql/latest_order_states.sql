SELECT line_id, account_id, ts, pair, side, qty, status, price, filled, total,
    count(*) OVER versions AS n_versions,
    min(landed_at) OVER versions AS first_landed_at, max(landed_at) OVER versions AS last_landed_at
FROM order_ingest
WHERE ts IS NOT NULL AND pair IS NOT NULL AND side IS NOT NULL AND qty IS NOT NULL
WINDOW versions AS (PARTITION BY account_id, ts, pair, side, qty)
QUALIFY row_number() OVER (versions ORDER BY landed_at DESC, line_id DESC) = 1
