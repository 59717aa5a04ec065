SELECT account_id, coin, min(ts) AS first_ts, max(ts) AS last_ts
FROM trade_legs
GROUP BY account_id, coin
