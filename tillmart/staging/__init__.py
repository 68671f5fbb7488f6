"""Type casting and cleaning of the raw feeds."""
