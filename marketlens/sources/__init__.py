"""Readers for raw inputs stored as Parquet tables or as landed CSV and JSON files."""
