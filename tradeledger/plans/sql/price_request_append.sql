SELECT ts, coin, usd_price, false AS is_new FROM price_table_load
UNION ALL
SELECT DISTINCT ts, coin, NULL, true FROM value_mirror_legs ANTI JOIN price_table_load USING (ts, coin) WHERE coin <> ''
