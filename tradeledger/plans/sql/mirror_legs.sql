SELECT * EXCLUDE (price, usd_unit_price, usd_total) FROM value_mirror_legs
