SELECT account_id,
    CASE WHEN month IS NOT NULL THEN 'month_coin' WHEN sale.coin IS NOT NULL THEN 'year_coin' ELSE 'year' END
        AS level,
    coalesce(month, year) AS period, coalesce(sale.coin, '*') AS coin,
    count(*) AS n_sales, count(*) FILTER (sale.gain IS NULL) AS n_without_gain,
    coalesce(sum(sell_amount), 0) AS proceeds, coalesce(sum(sale.gain), 0) AS gain
FROM (
    SELECT *, strftime(ts, '%Y') AS year, strftime(ts, '%Y-%m') AS month FROM numbered_ledger WHERE side = 'SELL'
) AS sale
GROUP BY account_id, year, ROLLUP (sale.coin, month)
