"""Ingest source files into raw tables as unmodified strings, with lineage and row count reconciliation."""
