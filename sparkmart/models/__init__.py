"""Pharmacy warehouse models and table specs: staging views, dimensions, facts and marts."""
