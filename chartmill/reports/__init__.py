"""Data quality reports on which rows each layer drops, keeps or duplicates, and why."""
