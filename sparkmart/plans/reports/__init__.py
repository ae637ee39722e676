"""Reports on deals, patients and revenue."""
