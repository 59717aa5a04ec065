SELECT account_id, pair, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS n_all_lines
FROM order_ingest
WHERE ts IS NOT NULL AND pair IS NOT NULL
GROUP BY account_id, pair
QUALIFY approx_lines * 500 >= n_all_lines
