WITH answers AS (
    SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '/USD/' || coin) AS rate
    FROM quote_payloads
)
SELECT request_id, coin, epoch_s, fetched_at,
    CASE WHEN json_type(rate) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND TRY_CAST(rate AS DOUBLE) > 0
        AND isfinite(TRY_CAST(rate AS DOUBLE)) THEN 1 / TRY_CAST(rate AS DOUBLE) END AS usd_price
FROM answers
