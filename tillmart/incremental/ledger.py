"""Overwrite month partitions of the stored ledger fact table with redelivered data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tillmart.errors import IntegrityError
from tillmart.functions.money import AMOUNT_TYPE
from tillmart.functions.parsing import read_period
from tillmart.model.facts import ledger_fact
from tillmart.operators.joins import join_null_safe
from tillmart.operators.reshape import union_by_name
from tillmart.operators.summing import total
from tillmart.plans.layers import amending
from tillmart.schemas import FEED_COLUMNS, raw_schema
from tillmart.sources.scratch import checkpoint_frame
from tillmart.staging.finance import rejected_ledger_lines, stage_ledger
from tillmart.warehouse import Warehouse

_RAW_TABLE = "raw_gl_opex_monthly"
_FIELDS = FEED_COLUMNS["gl_opex_monthly"]


def replace_ledger_months(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Overwrite each month that has a valid line in the incoming raw ledger, and return a report of all stored months.

    Ledger lines have no merge key, so each month partition is replaced in full; other partitions are untouched.
    Every incoming line is retained in the raw table. Unparseable lines are quarantined and fail a strict build,
    as they would in the initial load. Raises ``IntegrityError`` if a month's stored total then differs from its
    incoming total. The warehouse must pass its data quality checks again before it can be exported.
    """
    staged = stage_ledger(incoming)
    store = warehouse.store
    previous_totals = checkpoint_frame(
        _sum_by_month(warehouse.tables().fact_opex, "previous_total")
    )
    is_replaced = _is_in_months(
        read_period("period"), _collect_distinct_months(staged, col("month_start"))
    )
    with amending(warehouse, ["rejected_ledger", "unknown_account", "ledger_total"]):
        # Update the upstream layers too, so that the checks and the next restart see the same ledger.
        with warehouse.replacing_months() as pending:
            pending.write("fact_opex", ledger_fact(staged))
            if store.exists("stg_gl"):
                pending.write("stg_gl", staged)
            if store.exists(_RAW_TABLE):
                is_affected = _is_in_months(
                    col("month_start"),
                    _collect_distinct_months(incoming, read_period("period")),
                )
                raw = store.read(
                    _RAW_TABLE, f"{raw_schema('gl_opex_monthly')}, month_start date"
                ).where(is_affected)
                pending.write(
                    _RAW_TABLE,
                    _merge_ledger_lines(
                        raw.where(~is_replaced).drop("month_start"), incoming
                    ),
                )
        with warehouse.replacing() as pending:
            rejected = rejected_ledger_lines(incoming.select(*_FIELDS))
            if store.exists("quarantine_ledger"):
                rejected = _merge_ledger_lines(
                    store.read("quarantine_ledger").where(~is_replaced), rejected
                )
            pending.write("quarantine_ledger", rejected)

    stored = warehouse.tables().fact_opex.withColumns(
        {"total": col("amount_excl"), "fact_rows": lit(1)}
    )
    combined = union_by_name(
        [stored, previous_totals, _sum_by_month(staged, "delivered_total")]
    )
    monthly_totals = checkpoint_frame(
        total(
            combined,
            ["month_start"],
            "fact_rows",
            "total",
            "previous_total",
            "delivered_total",
        )
    )
    if mismatch := monthly_totals.where(
        "delivered_total is not null and not total <=> delivered_total"
    ).first():
        raise IntegrityError(
            f"{mismatch.month_start} holds {mismatch.total}, not {mismatch.delivered_total}"
        )
    action = (
        when(isnull("delivered_total"), "kept")
        .when(isnull("previous_total"), "added")
        .otherwise("replaced")
    )
    total_columns = (
        col(name).cast(AMOUNT_TYPE) for name in ("total", "previous_total")
    )
    return monthly_totals.select(
        "month_start", action.alias("action"), "fact_rows", *total_columns
    )


def _collect_distinct_months(lines: DataFrame, month: Column) -> list[date | None]:
    return [value for (value,) in lines.select(month).distinct().collect()]


def _is_in_months(month: Column, months: list[date | None]) -> Column:
    return when(month.isNull(), None in months).otherwise(
        month.isin([value for value in months if value])
    )


def _merge_ledger_lines(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append the incoming lines that are not already in ``existing``, so that retries are idempotent."""
    return union_by_name(
        [existing, join_null_safe(incoming, existing, _FIELDS, "left_anti")]
    )


def _sum_by_month(ledger: DataFrame, output_column: str) -> DataFrame:
    return ledger.groupBy("month_start").agg(F.sum("amount_excl").alias(output_column))
