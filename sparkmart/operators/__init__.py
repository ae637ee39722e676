"""Table-agnostic DataFrame transformations that do not write data."""
