"""Fuzzy name matching: sanctions screening and duplicate customers. No result carries a name."""
