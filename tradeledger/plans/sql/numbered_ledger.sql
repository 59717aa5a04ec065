WITH sided AS (
    SELECT *,
        CASE side WHEN 'BUY' THEN qty END AS buy_qty, CASE side WHEN 'SELL' THEN qty END AS sell_qty,
        CASE side WHEN 'BUY' THEN usd_unit_price END AS buy_price,
        CASE side WHEN 'SELL' THEN usd_unit_price END AS sell_price,
        CASE side WHEN 'BUY' THEN usd_total END AS buy_amount,
        CASE side WHEN 'SELL' THEN usd_total END AS sell_amount
    FROM numbered_legs
), summed AS (
    SELECT *,
        sum(buy_qty) OVER so_far AS cum_buy_qty, coalesce(sum(buy_amount) OVER so_far, 0) AS cum_buy_amount,
        coalesce(sum(sell_qty) OVER so_far, 0) AS cum_sell_qty,
        coalesce(sum(sell_amount) OVER so_far, 0) AS cum_sell_amount,
        count(*) FILTER (side = 'BUY') OVER so_far AS n_buys,
        count(*) FILTER (side = 'SELL') OVER so_far AS n_sells
    FROM sided
    WINDOW so_far AS (PARTITION BY account_id, coin ORDER BY leg_no)
), averaged AS (
    SELECT *,
        cum_buy_amount / nullif(cum_buy_qty, 0) AS avg_buy_price,
        cum_sell_amount / nullif(cum_sell_qty, 0) AS avg_sell_price,
        CASE WHEN abs(cum_buy_qty - cum_sell_qty) < 1e-9 * cum_buy_qty THEN 0
            ELSE cum_buy_qty - cum_sell_qty END AS position,
        (sell_price - avg_buy_price) * sell_qty AS gain
    FROM summed
)
SELECT *, coalesce(sum(gain) OVER (PARTITION BY account_id, coin ORDER BY leg_no), 0) AS realized_pnl
FROM averaged
