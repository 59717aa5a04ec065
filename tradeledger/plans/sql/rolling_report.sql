WITH latest AS (
    SELECT *
    FROM rolling_ledger
    QUALIFY row_number() OVER (
        PARTITION BY account_id, coin ORDER BY ts DESC, side DESC, leg_rank DESC, origin, seq DESC) = 1
)
SELECT account_id, latest.coin,
    CASE WHEN abs(roll_buy_qty - coalesce(roll_sell_qty, 0)) < 1e-9 * roll_buy_qty THEN 0
        ELSE roll_buy_qty - coalesce(roll_sell_qty, 0) END AS balance,
    roll_avg_buy_price * roll_buy_qty AS invested, roll_buy_qty * current_price AS bought_qty_value,
    balance * current_price AS balance_value, current_price, change_24h_pct,
    invested AS usd_bought, roll_avg_sell_price * roll_sell_qty AS usd_sold,
    roll_avg_buy_price, roll_buy_qty, first_buy_ts, last_buy_ts,
    roll_avg_sell_price, roll_sell_qty, first_sell_ts, last_sell_ts
FROM latest
JOIN market_prices AS market ON market.pair = latest.coin || 'USDT'
