WITH counted AS (
    SELECT *,
        row_number() OVER (PARTITION BY account_id ORDER BY leg_no) - count(*) OVER (
            PARTITION BY account_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 360 DAY PRECEDING
        ) AS n_legs
    FROM numbered_legs
)
SELECT account_id, origin, seq, leg_rank, ts, usd_total,
    sum(usd_total) OVER (PARTITION BY account_id ORDER BY leg_no ROWS n_legs - 1 PRECEDING) AS usd_total_roll_sum
FROM counted
