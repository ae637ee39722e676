"""Incremental load jobs, one for each incremental strategy."""
