"""Jobs that build a single model directly from the raw tables, with upstream models inlined."""
