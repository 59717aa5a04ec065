WITH flows AS (
    SELECT account_id, ts, usdt_amount AS paid_in, 0 AS paid_out, 0 AS proceeds
    FROM deposit_conversion
    WHERE ts IS NOT NULL AND usdt_amount IS NOT NULL
    UNION ALL
    SELECT account_id, ts, 0, (side = 'BUY')::INT * total, (side = 'SELL')::INT * total
    FROM booked_trades
    WHERE quote = 'USDT' AND side IN ('BUY', 'SELL') AND total IS NOT NULL
)
SELECT account_id, ts::DATE AS flow_date, sum(paid_in) AS deposited, sum(paid_out) AS spent,
    sum(proceeds) AS received,
    sum(deposited + received - spent) OVER (PARTITION BY account_id ORDER BY flow_date) AS balance
FROM flows
GROUP BY account_id, flow_date
