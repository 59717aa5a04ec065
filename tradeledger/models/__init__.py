"""Models trained on and applied to ledger data. Each takes and returns DataFrames."""
