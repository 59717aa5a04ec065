WITH answers AS (
    SELECT DISTINCT fetch_id, snapshot_ts, CASE WHEN json_valid(payload) THEN payload END AS answer
    FROM spot_payloads
)
SELECT fetch_id, snapshot_ts, answer ->> '$.symbol' AS pair, TRY_CAST(answer ->> '$.price' AS DOUBLE) AS price
FROM answers
WHERE json_type(answer, '$.symbol') = 'VARCHAR' AND price > 0 AND isfinite(price)
    AND regexp_full_match(answer ->> '$.price', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
