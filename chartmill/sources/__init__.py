"""Readers and writers for CSV exports, the Parquet layers and their SQL catalog."""
