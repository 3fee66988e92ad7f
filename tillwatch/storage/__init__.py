"""Storage for Parquet output tables and intermediate results."""
