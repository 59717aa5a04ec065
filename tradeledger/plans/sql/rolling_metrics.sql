WITH frames AS (
    SELECT leg.leg_no, sum(other.usd_total) / nullif(sum(other.qty), 0) AS roll_avg_price,
        sum(other.qty) AS roll_qty, min(other.ts) AS first_ts, max(other.ts) AS last_ts
    FROM numbered_legs AS leg
    JOIN numbered_legs AS other USING (account_id, coin, side)
    WHERE side IN ('BUY', 'SELL') AND other.leg_no <= leg.leg_no AND other.ts > leg.ts - INTERVAL 360 DAY
    GROUP BY leg.leg_no
)
SELECT * FROM numbered_legs JOIN frames USING (leg_no)
