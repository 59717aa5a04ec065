WITH unpriced AS (
    SELECT coin, count(*) AS n_holders, sum(position) AS position
    FROM latest_per_coin
    WHERE position > 0 AND coin || 'USDT' NOT IN (SELECT pair FROM market_prices)
    GROUP BY coin
), routes AS (
    SELECT leg.coin, leg.quote AS via, leg.current_price * bridge.current_price AS usdt_price
    FROM market_prices AS leg
    JOIN market_prices AS bridge ON bridge.pair = leg.quote || 'USDT'
    WHERE NOT leg.is_derived AND NOT bridge.is_derived AND leg.current_price > 0 AND bridge.current_price > 0
)
SELECT coin, via, 'USDT' AS quote, n_holders, position, usdt_price, position * usdt_price AS market_value
FROM unpriced
LEFT JOIN routes USING (coin)
