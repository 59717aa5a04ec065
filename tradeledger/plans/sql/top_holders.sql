SELECT coin,
    row_number() OVER (PARTITION BY coin ORDER BY round(market_value, 4) DESC, account_id)::INT AS holder_rank,
    account_id, position, market_value, market_value / sum(market_value) OVER (PARTITION BY coin) AS share
FROM active_holdings
QUALIFY holder_rank <= 10
