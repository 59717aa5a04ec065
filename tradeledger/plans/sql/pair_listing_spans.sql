WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_ts, snapshot_id) AS number FROM ticker_snapshot_export
), runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY pair ORDER BY number) AS n_missed
    FROM numbered
    WHERE coalesce(current_price, 1) <> 0
)
SELECT pair, row_number() OVER (PARTITION BY pair ORDER BY n_missed) AS span_no,
    min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts, count(*) AS n_snapshots,
    max(number) = (SELECT max(number) FROM numbered) AS is_current
FROM runs
GROUP BY pair, n_missed
