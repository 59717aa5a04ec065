SELECT unnest(['history.csv', 'history.txt', 'history.parquet', 'copy.txt']) AS output, *
FROM (
    SELECT account_id, count(*) AS n_rows, count(ts) AS n_timed, max(ts) AS last_ts,
        coalesce(sum(length(pair)), 0)::BIGINT AS pair_chars, coalesce(sum(abs(qty)), 0) AS qty_total
    FROM order_ingest
    GROUP BY account_id
)
