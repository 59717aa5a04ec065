WITH seen AS (
    SELECT pair, coin, quote, 1 AS lines, 0 AS snapshots FROM split_pairs WHERE ts IS NOT NULL
    UNION ALL
    SELECT pair, coin, quote, 0, 1 FROM ticker_snapshot_export
), widely_split AS (
    SELECT *, nullif(regexp_extract(pair, '(EUR|USD|USDT|BTC|ETH|BNB|USDC|VXUSD|ZLM|ORV)$'), '') AS wide_quote
    FROM seen
    WHERE pair IS NOT NULL
)
SELECT pair, coin, quote, pair[:length(pair) - length(wide_quote)] AS wide_coin, wide_quote,
    coalesce(quote <> wide_quote, false) AS is_missplit,
    sum(lines)::BIGINT AS n_lines, sum(snapshots)::BIGINT AS n_snapshots
FROM widely_split
GROUP BY pair, coin, quote, wide_quote
