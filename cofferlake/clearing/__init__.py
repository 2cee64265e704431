"""Card clearing file ingestion: delivery validation, record parsing and deduplication by content.

A well-formed file has a header (``H``), a line of detail column names, detail records (``D``), control
totals (``T``) and an end record (``Z``) with the detail count. Files are processed as DataFrames of
lines, so a large file is distributed across many tasks.
"""
