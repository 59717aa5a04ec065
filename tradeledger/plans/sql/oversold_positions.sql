WITH marked AS (
    SELECT *, CASE WHEN position IS NULL THEN cum_sell_qty ELSE -position END AS shortfall,
        leg_no = max(leg_no) OVER (PARTITION BY account_id, coin) AS is_last
    FROM numbered_ledger
)
SELECT account_id, coin, min(ts) AS first_short_ts, count(*) AS n_short_legs,
    max(shortfall) AS missing_qty, bool_or(is_last) AS still_short
FROM marked
WHERE shortfall > 0
GROUP BY account_id, coin
