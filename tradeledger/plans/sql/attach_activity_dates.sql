SELECT * FROM activity_dates LEFT JOIN attach_ticker USING (account_id, coin)
