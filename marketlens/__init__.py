"""Property-market analytics on Spark, from raw open-data files to per-city indicators."""

__version__ = "0.2.0"
