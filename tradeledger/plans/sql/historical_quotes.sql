SELECT coin, epoch_s,
    last(usd_price ORDER BY fetched_at, request_id) FILTER (usd_price IS NOT NULL) AS usd_price,
    count(*) AS n_requests, count(usd_price) AS n_usable
FROM parse_historical_quotes
GROUP BY coin, epoch_s
