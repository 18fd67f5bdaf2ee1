"""Readers and writers for compressed archives, Parquet tables and input datasets."""
