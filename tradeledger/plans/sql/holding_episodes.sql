WITH marked AS (
    SELECT *, coalesce(position > 0, false) AS is_open,
        coalesce(lag(position) OVER (PARTITION BY account_id, coin ORDER BY leg_no) > 0, false) AS was_open
    FROM numbered_ledger
), numbered AS (
    SELECT *,
        count(*) FILTER (NOT was_open) OVER (PARTITION BY account_id, coin ORDER BY leg_no) AS episode_no
    FROM marked
    WHERE is_open OR was_open
)
SELECT account_id, coin, episode_no, min(ts) AS opened_ts, min(ts) FILTER (NOT is_open) AS closed_ts,
    count(*) AS n_legs, max(position) AS peak_position,
    coalesce(sum(buy_amount), 0) AS usd_bought, coalesce(sum(sell_amount), 0) AS usd_sold
FROM numbered
GROUP BY account_id, coin, episode_no
