WITH fates AS (
    SELECT account_id, date_trunc('month', landed_at)::DATE AS landing_month, copies,
        CASE WHEN ts IS NULL THEN 1 WHEN coalesce(status, '') <> 'Filled' THEN 2 WHEN filled = 0 THEN 3
            WHEN quote IS NULL THEN 4 WHEN coin = 'EUR' THEN 5 WHEN bad_number THEN 6 ELSE 7 END AS fate
    FROM split_pairs
    JOIN (SELECT line_id, count(*) AS copies FROM order_exports GROUP BY line_id) USING (line_id)
)
SELECT account_id, landing_month, sum(copies)::BIGINT AS n_rows, (sum(copies) - count(*))::BIGINT AS n_repeats,
    count(*) FILTER (fate = 1) AS n_no_time, count(*) FILTER (fate = 2) AS n_not_filled,
    count(*) FILTER (fate = 3) AS n_zero_fill, count(*) FILTER (fate = 4) AS n_unknown_quote,
    count(*) FILTER (fate = 5) AS n_excluded, count(*) FILTER (fate = 6) AS n_bad_number,
    count(*) FILTER (fate = 7) AS n_booked
FROM fates
GROUP BY account_id, landing_month
