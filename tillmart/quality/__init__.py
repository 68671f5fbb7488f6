"""Data quality checks that gate publication, and reports of the rows that fail them."""
