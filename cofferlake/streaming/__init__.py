"""Incremental loads as Structured Streaming queries.

No query sets an event-time watermark, because late rows must never be dropped.
State is kept in regular tables or Spark's state store, and every micro-batch is idempotent.
"""
