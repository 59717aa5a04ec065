SELECT report_date, rates.* EXCLUDE (snapshot_id)
FROM cross_rates AS rates
JOIN (SELECT DISTINCT report_date, snapshot_id FROM daily_closing_tickers) USING (snapshot_id)
