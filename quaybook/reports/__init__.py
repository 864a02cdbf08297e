"""Breakdowns and time series derived from the monthly table."""
