WITH paid AS (
    SELECT account_id, sum(usdt_amount) AS usdt FROM deposit_conversion GROUP BY account_id
), realized AS (
    SELECT account_id, sum(realized_pnl) AS gain FROM latest_per_coin GROUP BY account_id
), held AS (
    SELECT account_id, count(*) AS n, sum(market_value) AS worth, sum(unrealized_pnl) AS open_gain
    FROM active_holdings
    GROUP BY account_id
)
SELECT account_id, coalesce(usdt, 0) AS deposited_usdt, coalesce(n, 0) AS n_holdings,
    coalesce(worth, 0) AS market_value, coalesce(open_gain, 0) AS unrealized_pnl, coalesce(gain, 0) AS realized_pnl,
    CASE WHEN usdt >= 1 THEN 100 * (realized_pnl + unrealized_pnl) / usdt END AS return_pct
FROM paid
FULL JOIN realized USING (account_id)
LEFT JOIN held USING (account_id)
