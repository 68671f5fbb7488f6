"""Storage layer: raw feeds, table directories and shared scratch space."""
