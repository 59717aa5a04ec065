SELECT * FROM split_pairs WHERE coalesce(coin, '') <> 'EUR'
