"""Batch jobs that transform raw ledgers and crosstabs into monthly tables."""
