SELECT *, pair[:length(pair) - length(quote)] AS coin
FROM (
    SELECT *, nullif(regexp_extract(pair, '(EUR|USD|USDT|BTC|ETH|BNB|USDC)$'), '') AS quote
    FROM order_ingest
)
