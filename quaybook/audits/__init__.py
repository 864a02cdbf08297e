"""Data quality checks that report input problems and their impact on the monthly table."""
