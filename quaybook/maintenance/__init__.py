"""Incremental maintenance of stored tables as corrections and new deliveries arrive."""
