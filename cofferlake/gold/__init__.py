"""The dimensional model: dimensions, the holder bridge table, and fact tables for movements, balances and loans."""
