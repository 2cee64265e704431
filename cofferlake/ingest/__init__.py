"""Ingest raw extracts and feed responses and register them in the bronze layer."""
