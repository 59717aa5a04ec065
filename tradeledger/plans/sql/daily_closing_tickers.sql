SELECT snapshot_ts::DATE AS report_date, *
FROM ticker_snapshot_export
QUALIFY rank() OVER (PARTITION BY snapshot_ts::DATE ORDER BY snapshot_ts DESC, snapshot_id DESC) = 1
