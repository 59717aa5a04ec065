WITH RECURSIVE rules AS (
    SELECT * FROM swap_rules WHERE ratio > 0 AND isfinite(ratio)
), walks AS (
    SELECT old_coin, new_coin, ratio, 1 AS steps FROM rules
    UNION ALL
    SELECT walks.old_coin, rules.new_coin, walks.ratio * rules.ratio, steps + 1
    FROM walks
    JOIN rules ON rules.old_coin = walks.new_coin
    WHERE steps < (SELECT count(*) FROM rules)
), ended AS (
    SELECT * FROM walks WHERE new_coin NOT IN (SELECT old_coin FROM rules)
)
SELECT account_id, origin, seq, coin AS traded_coin, coalesce(new_coin, coin) AS final_coin,
    coalesce(steps, 0) AS n_swaps, qty / coalesce(ratio, 1) AS qty, price * coalesce(ratio, 1) AS price,
    steps IS NULL AND coin IN (SELECT old_coin FROM rules) AS is_cyclic
FROM append_manual_trades
LEFT JOIN ended ON old_coin = coin
