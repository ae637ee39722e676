"""Jobs that track change history and run point-in-time queries."""
