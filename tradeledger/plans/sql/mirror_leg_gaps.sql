SELECT own.account_id, origin, seq, own.ts, own.pair, own.usd_total AS own_usd, mirror.usd_total AS mirror_usd,
    mirror_usd / nullif(own_usd, 0) AS value_ratio,
    CASE WHEN own_usd + mirror_usd IS NULL THEN 'one_sided' ELSE 'mismatch' END AS problem
FROM value_trades_usd AS own
JOIN value_mirror_legs AS mirror USING (origin, seq)
WHERE (own_usd IS NULL) <> (mirror_usd IS NULL) OR abs(mirror_usd - own_usd) > 0.01 * abs(own_usd)
