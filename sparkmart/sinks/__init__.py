"""Table sinks: atomic publishing on plain Parquet, incremental strategies and the audit log."""
