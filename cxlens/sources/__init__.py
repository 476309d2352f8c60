"""Readers and writers for the star tables: Parquet, header CSV and the month layout."""
