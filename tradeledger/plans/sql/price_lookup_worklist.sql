SELECT ts, price_coin AS coin, coalesce(state, 'absent') AS state, count(*) AS n_legs,
    count(DISTINCT account_id) AS n_accounts,
    sum(abs(CASE leg_rank WHEN 1 THEN qty * price ELSE qty END)) AS unvalued_qty
FROM legs_needing_prices
WHERE state IS DISTINCT FROM 'priced'
GROUP BY ts, price_coin, state
