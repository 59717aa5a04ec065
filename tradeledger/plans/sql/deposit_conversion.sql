SELECT deposit_id, account_id,
    CASE WHEN strftime(try_strptime(date_utc, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = date_utc
        THEN try_strptime(date_utc, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(amount AS DOUBLE)) THEN TRY_CAST(amount AS DOUBLE) END AS eur_amount,
    eur_amount * (SELECT price FROM latest_spot_prices WHERE pair = 'EURUSDT') AS usdt_amount
FROM (SELECT DISTINCT ON (deposit_id) * FROM deposit_exports)
