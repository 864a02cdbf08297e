"""Intermediate results of the monthly jobs, for debugging where a row is dropped or changed."""
