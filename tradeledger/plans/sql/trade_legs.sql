SELECT * FROM value_trades_usd
UNION ALL
SELECT * FROM value_mirror_legs
