"""Read raw source tables and CSV files with explicit schemas, and check source freshness."""
