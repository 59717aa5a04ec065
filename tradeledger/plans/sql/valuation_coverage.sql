SELECT price_coin, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_legs,
    count(*) FILTER (state = 'priced') AS n_priced, count(*) FILTER (state = 'pending') AS n_pending,
    count(*) FILTER (state = 'conflict') AS n_conflict, count(*) FILTER (state IS NULL) AS n_absent,
    count(DISTINCT ts) FILTER (coalesce(state, '') <> 'priced') AS n_missing_keys,
    count(DISTINCT account_id) FILTER (coalesce(state, '') <> 'priced') AS n_accounts_affected
FROM legs_needing_prices
GROUP BY price_coin, month_start
