"""Incremental loads that apply a new batch to stored tables, with the same result as a full rebuild."""
