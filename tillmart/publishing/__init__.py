"""Warehouse exports: the data marts for report users and the signed P&L for finance."""
