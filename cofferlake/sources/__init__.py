"""Data sources and storage: contracts, extracts and lake tables."""
