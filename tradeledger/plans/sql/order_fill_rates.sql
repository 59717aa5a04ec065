SELECT pair, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_orders,
    count(*) FILTER (status = 'Filled') AS n_filled,
    count(*) FILTER (status IN ('Canceled', 'Expired')) AS n_canceled,
    n_orders - n_filled - n_canceled AS n_other, n_filled / n_orders AS fill_rate,
    count(*) FILTER (coalesce(status, '') <> 'Filled' AND filled > 0) AS n_partial,
    coalesce(sum(filled) FILTER (coalesce(status, '') <> 'Filled' AND filled > 0), 0) AS unbooked_qty
FROM latest_order_states
GROUP BY pair, month_start
