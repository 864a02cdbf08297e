"""Readers for stored tables, delimited files and zipped extracts."""
