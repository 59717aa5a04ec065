SELECT a.coin AS coin_a, b.coin AS coin_b, count(*) AS n_days,
    CASE WHEN least(max(a.return_pct) - min(a.return_pct), max(b.return_pct) - min(b.return_pct)) > 1e-6
        THEN corr(a.return_pct, b.return_pct) END AS correlation
FROM daily_coin_prices AS a
JOIN daily_coin_prices AS b ON a.price_date = b.price_date AND a.coin < b.coin
WHERE a.return_pct IS NOT NULL AND b.return_pct IS NOT NULL
GROUP BY a.coin, b.coin
HAVING count(*) >= 3
