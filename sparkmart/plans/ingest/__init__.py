"""Ingestion jobs: source freshness checks, lookup tables and CSV loads."""
