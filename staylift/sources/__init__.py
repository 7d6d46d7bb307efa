"""Readers and writers for CSV source files, Parquet datasets and incrementally updated tables."""
