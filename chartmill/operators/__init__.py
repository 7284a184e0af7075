"""Generic DataFrame operators that take column names, independent of the health-record schema."""
