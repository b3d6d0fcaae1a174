"""Readers and writers for Parquet tables, CSV and JSON files, and incrementally loaded tables."""
