SELECT line_id, account_id, ts, quote, epoch(ts)::BIGINT AS epoch_s
FROM executed_trades
WHERE quote NOT IN ('USDT', 'USD')
