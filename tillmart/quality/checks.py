"""The sixteen data quality checks on the star schema. Each counts the rows that violate a rule, so zero is a pass.

All checks run concurrently, even if some fail. The sales fact is scanned three times: for key uniqueness, for item
references, and for totals and violation counts by branch and month, which feed the remaining sales checks. Only dates
that could fail a check stay at daily grain; the rest are rolled up by month.
"""

from collections import Counter
from collections.abc import Iterator
from enum import Enum
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from tillmart.catalog import Source, open_tables
from tillmart.functions.parsing import read_amount, read_integer
from tillmart.measures.branches import with_branch
from tillmart.measures.daily import with_daily_totals
from tillmart.model.facts import COST_COLUMNS
from tillmart.operators.concurrency import run_concurrently
from tillmart.operators.counting import (
    bitmap_position,
    collect_counts,
    count_rows,
    count_total_mismatch,
    count_duplicates,
    sum_counts,
)
from tillmart.operators.joins import broadcast_periods, join_dimension
from tillmart.progress import StepResult
from tillmart.quality import rules
from tillmart.quality.reconciliation import (
    reconcile_control_totals,
    warehouse_fingerprint,
)
from tillmart.schemas import DIMENSIONS, KEYS
from tillmart.sources.literals import create_small_dataframe
from tillmart.sources.store import TableStore
from tillmart.staging.till_lines import REFUND, SALE
from tillmart.tables import Tables

HALF_A_CENT = 0.005

_REPORT_SCHEMA = "check_no int, check_group string, check_name string, bad_rows bigint, status string"
_SALES_NUMBERS = (
    "qty",
    "gross_sales_excl",
    "discount_excl",
    "net_sales_excl",
    *COST_COLUMNS,
)


class Check(Enum):
    """A data quality check, defined by its number, its group and the statement it asserts."""

    SALES_KEY = 1, "keys", "No sales line occurs twice"
    LEDGER_KEY = 2, "keys", "No branch has two ledger rows for a month and account"
    BUDGET_KEY = 3, "keys", "No branch has two budgets for a month and measure"
    DIMENSION_KEYS = 4, "keys", "No day, branch, item or account is listed twice"
    LINE_LINKS = 5, "links", "Till lines refer to listed branches, items and days"
    MONTHLY_LINKS = (
        6,
        "links",
        "Ledger and budget rows refer to listed branches, accounts and months",
    )
    LINES_KEPT = 7, "conservation", "Each raw till line became a sale, a void or a test"
    LEDGER_KEPT = 8, "conservation", "The ledger fact adds up to the raw ledger"
    SALES_FILLED = (
        9,
        "values",
        "Sales lines have all their quantities, amounts and costs",
    )
    MONTHLY_FILLED = 10, "values", "Ledger and budget rows have their amounts"
    SALES_ONLY = 11, "rules", "No void or test line is among the sales"
    SIGNS = 12, "rules", "The sign of each line fits its type"
    ARITHMETIC = 13, "rules", "Net sales and gross profit follow from their parts"
    LIFETIME = 14, "rules", "Branches sold only while they were open"
    MONTHS = 15, "coverage", "Open branches have sales and costs in each month"
    CONTROL_TOTALS = 16, "finance", "Each period ties to finance's totals"

    def __init__(self, number: int, group: str, statement: str):
        self.number = number
        self.group = group
        self.statement = statement


def count_bad_rows(
    spark: SparkSession, source: Source, report_store: TableStore | None = None
) -> dict[Check, int]:
    """Count the violations of every check. Write the reconciliation and fingerprint to ``report_store`` if given."""
    tables = open_tables(spark, source)

    def count_unreconciled_periods(aggregated: Tables) -> int:
        periods = reconcile_control_totals(spark, aggregated)
        return (
            (report_store.keep("reconciliation", periods) if report_store else periods)
            .where("not is_tied")
            .count()
        )

    def run_aggregate_checks() -> Counter[str]:
        # Copy the stored value, because computing the line measures overwrites ``gross_profit`` with ticks.
        lines = _with_valid_day_flag(tables).withColumn(
            "stored_profit", col("gross_profit")
        )
        aggregated = with_daily_totals(
            tables.replace(costed_lines=lines),
            "sales",
            "gross_profit",
            counts=_line_violations(tables),
            pooled=col("is_sound_day"),
        )
        actions = [
            lambda: count_unreconciled_periods(aggregated),
            lambda: collect_counts(spark, _content_checks(aggregated)),
        ]
        if report_store:
            actions.append(
                lambda: report_store.write(
                    "fingerprint", warehouse_fingerprint(spark, aggregated)
                )
            )
        unreconciled_count, violation_counts, *_ = run_concurrently(spark, actions)
        return Counter(
            {**violation_counts, Check.CONTROL_TOTALS.name: unreconciled_count}
        )

    counts, integrity_counts = run_concurrently(
        spark,
        [
            run_aggregate_checks,
            lambda: collect_counts(
                spark, chain(_completeness_checks(tables), _keys(tables))
            ),
        ],
    )
    counts.update(integrity_counts)
    # Use the absolute value so that both extra and missing lines fail the check.
    return {check: abs(counts[check.name]) for check in Check}


def check_warehouse(
    spark: SparkSession, source: Source, report_store: TableStore
) -> StepResult:
    """Validate a warehouse without modifying it, and write the check report, reconciliation and fingerprint."""
    violation_counts = count_bad_rows(spark, source, report_store)
    rows = [
        (check.number, check.group, check.statement, count, "FAIL" if count else "PASS")
        for check, count in violation_counts.items()
    ]
    report = create_small_dataframe(spark, rows, _REPORT_SCHEMA)
    report_store.write("checks", report)
    return StepResult(
        report,
        [check.name.lower() for check, count in violation_counts.items() if count],
    )


def compare_checks(spark: SparkSession, before: Source, after: Source) -> DataFrame:
    """Flag the checks with more violations in ``after``, such as a trial build or corrupted copy, than ``before``."""
    before_counts, after_counts = run_concurrently(
        spark,
        [lambda: count_bad_rows(spark, before), lambda: count_bad_rows(spark, after)],
    )
    rows = [
        (
            check.number,
            before_counts[check],
            after_counts[check],
            after_counts[check] > before_counts[check],
        )
        for check in Check
    ]
    return create_small_dataframe(
        spark,
        rows,
        "check_no int, bad_before bigint, bad_after bigint, has_fired boolean",
    )


def _keys(tables: Tables) -> Iterator[DataFrame]:
    yield rules.count_duplicate_lines(Check.SALES_KEY.name, tables.fact_sales)
    uniqueness_checks = {
        "fact_opex": Check.LEDGER_KEY,
        "fact_budget": Check.BUDGET_KEY,
        **dict.fromkeys(DIMENSIONS, Check.DIMENSION_KEYS),
    }
    for name, check in uniqueness_checks.items():
        yield count_duplicates(check.name, tables[name], KEYS[name])


def _completeness_checks(tables: Tables) -> Iterator[DataFrame]:
    yield _count_distinct_raw_lines(Check.LINES_KEPT.name, tables)
    yield count_rows(Check.LINES_KEPT.name, tables.fact_voids, -1)
    raw_ledger = tables.raw_gl_opex_monthly.withColumn(
        "amount_excl", read_amount("amount_excl")
    )
    yield count_total_mismatch(
        Check.LEDGER_KEPT.name, raw_ledger, tables.fact_opex, "amount_excl"
    )


def _count_distinct_raw_lines(check_name: str, tables: Tables) -> DataFrame:
    """Count the distinct raw line keys, excluding any key with a test cashier row. Nulls compare as equal.

    Line numbers in canonical integer format are packed into a bitmap per transaction. Any other string is grouped
    separately.
    """
    is_test = trim("cashier").eqNullSafe(tables.settings.test_cashier)
    lines = tables.raw_pos_sales.withColumn("number", read_integer("line_no"))
    noncanonical_line_no = when(
        ~col("number").cast("string").eqNullSafe(col("line_no")), col("line_no")
    )
    word_index, bit_mask = bitmap_position("number")
    line_count = bit_count(bit_or(bit_mask)) - bit_count(
        bit_or(when(is_test, bit_mask).otherwise(0))
    )
    return count_rows(
        check_name,
        lines.groupBy("txn_id", word_index, noncanonical_line_no).agg(
            line_count.alias("lines")
        ),
        col("lines"),
    )


def _with_valid_day_flag(tables: Tables) -> DataFrame:
    """Add ``is_sound_day`` to the sales fact.

    The flag is true if the date is in ``dim_date`` and no ``dim_branch`` row shows the branch as closed on that date.
    """
    date_bounds = {"open_date": F.max("open_date"), "close_date": F.min("close_date")}
    branches = tables.dim_branch.groupBy("branch_code").agg(
        *(bound.alias(name) for name, bound in date_bounds.items())
    )
    dates = tables.dim_date.select(
        col("date").alias("txn_date"), lit(True).alias("is_listed")
    ).distinct()
    lines = join_dimension(tables.fact_sales, branches, "branch_code", *date_bounds)
    is_valid = when(rules.is_outside_lifetime(), False).otherwise(
        isnotnull("is_listed")
    )
    return lines.join(broadcast_periods(dates), "txn_date", "left").withColumn(
        "is_sound_day", is_valid
    )


def _line_violations(tables: Tables) -> dict[str, Column]:
    is_test = col("cashier") == tables.settings.test_cashier
    return {
        Check.SALES_FILLED.name: expr(
            " or ".join(f"{name} is null" for name in _SALES_NUMBERS)
        ),
        Check.SALES_ONLY.name: isnull("txn_type")
        | ~col("txn_type").isin(SALE, REFUND)
        | is_test,
        Check.SIGNS.name: rules.has_wrong_sign(),
        Check.ARITHMETIC.name: (
            expr("abs(net_sales_excl - gross_sales_excl + discount_excl)") > HALF_A_CENT
        )
        | (
            expr("abs(stored_profit - net_sales_excl + cost_of_sales_excl)")
            > HALF_A_CENT
        ),
    }


def _content_checks(aggregated: Tables) -> Iterator[DataFrame]:
    is_line_fact = col("fact_name").isin("fact_sales", "fact_voids")
    foreign_key_check = when(is_line_fact, Check.LINE_LINKS.name).otherwise(
        Check.MONTHLY_LINKS.name
    )
    yield count_rows(
        foreign_key_check, rules.find_orphan_keys(aggregated), col("fact_rows")
    )
    count_exprs = {
        **{name: col(name) for name in _line_violations(aggregated)},
        Check.LIFETIME.name: when(rules.is_outside_lifetime(), col("sales_rows")),
        Check.LINES_KEPT.name: -col("sales_rows"),
    }
    yield sum_counts(
        with_branch(aggregated, aggregated.sales_days, "open_date", "close_date"),
        count_exprs,
    )
    yield count_rows(
        Check.MONTHLY_FILLED.name, aggregated.fact_opex.where(isnull("amount_excl"))
    )
    yield count_rows(
        Check.MONTHLY_FILLED.name, aggregated.fact_budget.where(isnull("budget_amount"))
    )
    yield count_rows(Check.MONTHS.name, rules.missing_months(aggregated))
