SELECT * FROM price_history
UNION ALL
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S'), coin, NULL FROM price_request_append WHERE is_new
