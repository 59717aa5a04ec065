SELECT leg.*, CASE leg_rank WHEN 1 THEN quote ELSE leg.coin END AS price_coin, known.state
FROM trade_legs AS leg
LEFT JOIN price_table_load AS known
    ON known.ts = leg.ts AND known.coin = CASE leg_rank WHEN 1 THEN quote ELSE leg.coin END
WHERE leg_rank > 0
