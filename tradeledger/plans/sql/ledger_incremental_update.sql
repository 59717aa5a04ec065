WITH marked AS (
    SELECT *,
        origin = 'export' AND seq IN (SELECT line_id FROM order_exports WHERE landed_at >= '2024-06-01') AS is_new
    FROM numbered_ledger
)
SELECT account_id, origin, seq, leg_rank, ts, coin, side, n_buys, n_sells, avg_buy_price, avg_sell_price,
    position, realized_pnl,
    CASE WHEN is_new THEN 'inserted'
        WHEN bool_or(is_new) OVER (PARTITION BY account_id, coin ORDER BY leg_no) THEN 'restated'
        ELSE 'kept' END AS change_kind
FROM marked
