WITH arrays AS (
    SELECT snapshot_id, snapshot_ts,
        json_extract(CASE WHEN json_valid(payload) THEN payload END, '$[*]') AS entries
    FROM ticker_payloads
), entries AS (
    SELECT snapshot_id, snapshot_ts, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM arrays
    WHERE list_bool_and(list_transform(entries, lambda e: json_type(e) IS NOT DISTINCT FROM 'OBJECT'))
), last_entries AS (
    SELECT snapshot_id, snapshot_ts, entry ->> 'symbol' AS pair,
        list_transform([entry ->> 'priceChangePercent', entry ->> 'lastPrice'], lambda cell: CASE
            WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(cell AS DOUBLE))
            THEN TRY_CAST(cell AS DOUBLE) END) AS numbers,
        nullif(regexp_extract(pair, '(EUR|USD|USDT|BTC|ETH|BNB|USDC)$'), '') AS quote
    FROM entries
    WHERE json_type(entry, '$.symbol') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, pair ORDER BY place DESC) = 1
)
SELECT snapshot_id, snapshot_ts, pair, numbers[1] AS change_24h_pct, numbers[2] AS current_price,
    pair[:length(pair) - length(quote)] AS coin, quote
FROM last_entries
