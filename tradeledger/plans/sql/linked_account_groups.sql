WITH RECURSIVE held AS (
    SELECT DISTINCT account_id, ts, pair, side, qty, price FROM executed_trades
), links AS (
    SELECT one.account_id AS a, other.account_id AS b
    FROM held AS one
    JOIN held AS other USING (ts, pair, side, qty, price)
    WHERE a <> b
    GROUP BY a, b
    HAVING count(*) >= 3
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS account_id, min(b) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.a = reached.a) AS n_links
FROM reached
GROUP BY a
