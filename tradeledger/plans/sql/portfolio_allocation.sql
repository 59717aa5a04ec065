SELECT *, sum(weight) OVER (PARTITION BY account_id ORDER BY value_rank) AS cum_weight,
    1 / sum(weight * weight) OVER (PARTITION BY account_id) AS effective_holdings
FROM (
    SELECT account_id, coin, market_value, value_rank,
        market_value / sum(market_value) OVER (PARTITION BY account_id) AS weight
    FROM active_holdings
)
