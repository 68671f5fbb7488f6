"""Validated sales, cost and budget data marts for a restaurant chain, built on PySpark."""

from tillmart.catalog import open_tables
from tillmart.settings import Settings
from tillmart.tables import Tables
from tillmart.warehouse import Warehouse

__all__ = ["Settings", "Tables", "Warehouse", "open_tables"]
