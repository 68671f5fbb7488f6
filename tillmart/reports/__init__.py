"""Management reports: P&L, budget and prior-year comparisons, store KPIs and product margins.

Each report takes a session and a source (see ``open_tables``) and covers facts dated within the calendar.
Amounts are rounded to cents as the final step; percentages are unrounded, and null on division by zero.
"""
