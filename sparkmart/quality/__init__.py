"""Quality checks, schema contracts and column profiles. All return DataFrames and write nothing."""
