SELECT *
FROM transaction_ledger
QUALIFY row_number() OVER (PARTITION BY account_id, coin ORDER BY ts DESC, leg_rank DESC, origin, seq DESC) = 1
