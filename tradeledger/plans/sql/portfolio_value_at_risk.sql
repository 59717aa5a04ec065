WITH scenarios AS (
    SELECT *,
        unnest((SELECT list(DISTINCT price_date) FROM daily_coin_prices WHERE return_pct IS NOT NULL))
            AS price_date
    FROM active_holdings
), outcomes AS (
    SELECT account_id, sum(market_value) AS worth, sum(market_value * coalesce(return_pct, 0) / 100) AS outcome
    FROM scenarios
    LEFT JOIN daily_coin_prices USING (coin, price_date)
    GROUP BY account_id, price_date
), bad_days AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS n_days
    FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY outcome) <= ceil(n_days / 20)
)
SELECT account_id, max(worth) AS market_value, n_days,
    -max(outcome) AS value_at_risk, -avg(outcome) AS expected_shortfall, -min(outcome) AS worst_loss
FROM bad_days
GROUP BY account_id, n_days
