WITH counted AS (
    SELECT *,
        origin = 'export' AND seq IN (SELECT line_id FROM order_exports WHERE landed_at >= '2024-01-01') AS is_late
    FROM numbered_ledger
    WHERE ts < '2024-01-01'
), final AS (
    SELECT account_id, coin, count(*) FILTER (is_late) AS n_late_legs,
        arg_max_null(position, leg_no) AS final_position, arg_max_null(realized_pnl, leg_no) AS final_pnl
    FROM counted
    GROUP BY account_id, coin
), on_time AS (
    SELECT *, coalesce(sum(buy_amount) OVER so_far, 0) / nullif(sum(buy_qty) OVER so_far, 0) AS cost
    FROM counted
    WHERE NOT is_late
    WINDOW so_far AS (PARTITION BY account_id, coin ORDER BY leg_no)
), reported AS (
    SELECT account_id, coin, sum(buy_qty) - coalesce(sum(sell_qty), 0) AS net,
        CASE WHEN abs(net) < 1e-9 * sum(buy_qty) THEN 0 ELSE net END AS reported_position,
        coalesce(sum((sell_price - cost) * sell_qty), 0) AS reported_pnl
    FROM on_time
    GROUP BY account_id, coin
)
SELECT account_id, coin, n_late_legs, reported_position, final_position, reported_pnl, final_pnl
FROM final
LEFT JOIN reported USING (account_id, coin)
WHERE n_late_legs > 0
