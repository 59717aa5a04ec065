SELECT request.*, usd_price
FROM price_requests AS request
LEFT JOIN historical_quotes AS answer ON answer.coin = request.quote AND answer.epoch_s = request.epoch_s
