SELECT * FROM order_ingest WHERE status = 'Filled' AND ts IS NOT NULL AND coalesce(filled, 1) <> 0
