"""Data profiling of the raw feeds before cleaning. Case and whitespace are significant, and duplicates are counted."""
