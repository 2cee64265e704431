"""A PySpark lakehouse for a retail bank: validated ingestion, change history, exact decimal arithmetic and reporting."""

__version__ = "0.1.0"
