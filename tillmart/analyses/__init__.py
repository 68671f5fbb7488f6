"""Diagnostic analyses that explain the reports: sources of growth, underperforming branches and their drivers.

Like the reports, each takes a SparkSession and a source, and covers facts within the calendar's date range.
"""
