"""Sinks for published outputs, incrementally updated tables and scratch storage."""
