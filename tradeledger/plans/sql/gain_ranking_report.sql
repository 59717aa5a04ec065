WITH trades AS (
    SELECT * FROM split_pairs
    WHERE ts IS NOT NULL AND coalesce(filled, 1) <> 0 AND coin <> 'EUR' AND NOT bad_number
), legs AS (
    SELECT account_id, line_id, (quote NOT IN ('USDT', 'USD'))::INT AS leg_rank, trades.ts, trades.coin, side,
        qty, price * CASE WHEN leg_rank = 0 THEN 1 ELSE usd_price END AS unit_price
    FROM trades
    LEFT JOIN price_table_load AS known ON known.ts = trades.ts AND known.coin = quote
    UNION ALL
    SELECT account_id, line_id, 2, trades.ts - INTERVAL 1 SECOND, quote,
        CASE WHEN side = 'SELL' THEN 'BUY' ELSE 'SELL' END, total, usd_price
    FROM trades
    LEFT JOIN price_table_load AS known ON known.ts = trades.ts - INTERVAL 1 SECOND AND known.coin = quote
    WHERE quote NOT IN ('USDT', 'EUR')
), costed AS (
    SELECT *,
        coalesce(sum(qty * unit_price) FILTER (side = 'BUY') OVER so_far, 0)
            / nullif(sum(qty) FILTER (side = 'BUY') OVER so_far, 0) AS cost
    FROM legs
    WINDOW so_far AS (PARTITION BY account_id, coin ORDER BY ts, leg_rank, line_id)
), held AS (
    SELECT account_id, coin,
        sum(qty) FILTER (side = 'BUY') AS bought, coalesce(sum(qty) FILTER (side = 'SELL'), 0) AS sold,
        coalesce(sum(qty * unit_price) FILTER (side = 'BUY'), 0) / nullif(bought, 0) AS avg_buy_price,
        coalesce(sum(qty * unit_price) FILTER (side = 'SELL'), 0) / nullif(sold, 0) AS avg_sell_price,
        CASE WHEN abs(bought - sold) < 1e-9 * bought THEN 0 ELSE bought - sold END AS position,
        count(*) FILTER (side = 'BUY') AS n_buys, count(*) FILTER (side = 'SELL') AS n_sells,
        coalesce(sum((unit_price - cost) * qty) FILTER (side = 'SELL'), 0) AS realized_pnl
    FROM costed
    GROUP BY account_id, coin
), valued AS (
    SELECT account_id, held.coin, position * current_price - position * avg_buy_price AS unrealized_pnl,
        100 * unrealized_pnl / nullif(position * avg_buy_price, 0) AS unrealized_pct,
        realized_pnl, current_price, change_24h_pct, avg_buy_price, avg_sell_price, position, n_buys, n_sells
    FROM held
    JOIN market_prices AS market ON market.pair = held.coin || 'USDT'
)
SELECT *,
    row_number() OVER (
        PARTITION BY account_id
        ORDER BY CASE WHEN abs(unrealized_pnl) < 1e-6 THEN 0 ELSE unrealized_pnl END DESC NULLS LAST, coin
    )::INT AS gain_rank
FROM valued
