"""News analytics on Spark: ingestion, sentiment scoring and reporting for categorised headlines."""

__version__ = "0.1.0"
