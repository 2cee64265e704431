"""Generic DataFrame transformations with no banking-specific logic.

All operators assume skewed data: a single key may account for a large share of the rows.
"""
