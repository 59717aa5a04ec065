SELECT coin, count(*) AS n_holders, count(*) FILTER (unrealized_pnl > 1e-6) AS n_in_profit,
    coalesce(sum(position), 0) AS position, sum(market_value) AS market_value,
    coalesce(sum(cost_basis), 0) AS cost_basis, median(market_value) AS median_value,
    max(market_value) / sum(market_value) AS largest_share
FROM active_holdings
GROUP BY coin
