"""The star schema: four fact tables and four dimension tables."""
