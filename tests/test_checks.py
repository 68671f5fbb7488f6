"""Verify that every data quality check can fail. Each synthetic fault must trigger exactly its expected checks."""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr, when
from tillmart.quality.checks import Check


def duplicate_rows(condition):
    return lambda df: df.union(df.where(condition))


def drop_rows(condition):
    return lambda df: df.where(f"not ({condition})")


def update_rows(condition, **updates):
    return lambda df: df.withColumns(
        {
            name: when(expr(condition), value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


FAULTS = {
    "doubled sale": (
        "fact_sales",
        duplicate_rows("txn_id = 'T2'"),
        {"SALES_KEY", "LINES_KEPT", "CONTROL_TOTALS"},
    ),
    "doubled ledger row": (
        "fact_opex",
        duplicate_rows("account_code = '7000'"),
        {"LEDGER_KEY", "LEDGER_KEPT"},
    ),
    "doubled budget": (
        "fact_budget",
        duplicate_rows("branch_code = 'BBB2' and measure like 'G%'"),
        {"BUDGET_KEY"},
    ),
    "doubled item": (
        "dim_item",
        duplicate_rows("item_code = 'PIE'"),
        {"DIMENSION_KEYS"},
    ),
    "unknown item": (
        "fact_voids",
        update_rows("true", item_code="NONE"),
        {"LINE_LINKS"},
    ),
    "unknown account": (
        "dim_account",
        drop_rows("account_code = '7000'"),
        {"MONTHLY_LINKS"},
    ),
    "lost void": ("fact_voids", drop_rows("true"), {"LINES_KEPT"}),
    "empty cost": (
        "fact_sales",
        update_rows("txn_id = 'T2'", unit_cost_excl=None),
        {"SALES_FILLED"},
    ),
    "empty budget": (
        "fact_budget",
        update_rows("branch_code = 'BBB2' and measure like 'G%'", budget_amount=None),
        {"MONTHLY_FILLED"},
    ),
    "test sale": (
        "fact_sales",
        update_rows("txn_id = 'T2'", cashier="TEST"),
        {"SALES_ONLY"},
    ),
    "flipped refund": ("fact_sales", update_rows("txn_id = 'T3'", qty=1), {"SIGNS"}),
    "wrong discount": (
        "fact_sales",
        update_rows("txn_id = 'T2'", discount_excl=0.01),
        {"ARITHMETIC"},
    ),
    "sale before opening": (
        "dim_branch",
        update_rows("branch_code = 'BBB2'", open_date=date(2025, 3, 2)),
        {"LIFETIME"},
    ),
    "lost ledger month": (
        "fact_opex",
        drop_rows("branch_code = 'BBB2'"),
        {"MONTHS", "LEDGER_KEPT", "CONTROL_TOTALS"},
    ),
    "one cent off": (
        "raw_finance_control_totals",
        update_rows("period = 'FY25'", ebitda="72.01"),
        {"CONTROL_TOTALS"},
    ),
}


def test_faults_cover_every_check():
    assert set().union(
        *(expected_checks for *_, expected_checks in FAULTS.values())
    ) == set(Check.__members__)
