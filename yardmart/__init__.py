"""Weekly football analytics on Spark: build core tables, marts and reports from raw feeds."""

__version__ = "0.1.0"
