WITH counted AS (
    SELECT *,
        row_number() OVER (PARTITION BY coin ORDER BY leg_no) - count(*) OVER (
            PARTITION BY coin ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 360 DAY PRECEDING
        ) AS n_legs
    FROM numbered_legs
)
SELECT origin, seq, leg_rank, coin, ts, usd_unit_price,
    min(usd_unit_price) OVER frame AS roll_min_price, max(usd_unit_price) OVER frame AS roll_max_price,
    sum(usd_total) OVER frame AS roll_usd_total, n_legs
FROM counted
WINDOW frame AS (PARTITION BY coin ORDER BY leg_no ROWS n_legs - 1 PRECEDING)
