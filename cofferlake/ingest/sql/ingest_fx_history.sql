SELECT * EXCLUDE (kind) FROM landed_rates WHERE kind = 'fx_range'
