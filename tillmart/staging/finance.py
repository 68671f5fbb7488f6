"""Staging transformations for the ledger, budget sheet and finance control totals."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, map_from_arrays, when

from tillmart.errors import FeedError
from tillmart.functions.columns import quoted
from tillmart.functions.fiscal import MONTH_NAMES
from tillmart.functions.parsing import read_amount, read_period
from tillmart.functions.text import clean_branch_code, clean_code, tidy
from tillmart.schemas import FEED_COLUMNS, LINEAGE_COLUMNS

_MONTH_HEADER = re.compile(rf"({'|'.join(MONTH_NAMES)})[-_ ]([0-9]{{2}})")


def ledger_fields() -> dict[str, Column]:
    """Return the expressions that parse each raw ledger field. Invalid values become null."""
    return {
        "branch_code": clean_branch_code("branch_code"),
        "month_start": read_period("period"),
        "account_code": tidy("account_code"),
        "amount_excl": read_amount("amount_excl"),
    }


def stage_ledger(raw_df: DataFrame) -> DataFrame:
    """Parse ledger lines and drop invalid ones. Lines have no key, so identical lines are not deduplicated."""
    return raw_df.select(
        *(expr.alias(name) for name, expr in ledger_fields().items())
    ).dropna()


def ledger_reject_reason() -> Column:
    """Return the first rejection reason for a raw ledger line, or null if it is valid."""
    fields = ledger_fields()
    return (
        when(fields["month_start"].isNull(), "bad_period")
        .when(
            fields["branch_code"].isNull() | fields["account_code"].isNull(),
            "blank_code",
        )
        .when(fields["amount_excl"].isNull(), "bad_number")
    )


def rejected_ledger_lines(raw_df: DataFrame) -> DataFrame:
    """Return invalid ledger lines with their raw values and rejection reason."""
    return raw_df.select(ledger_reject_reason().alias("reason"), "*").where(
        isnotnull("reason")
    )


def budget_month_columns(raw_df: DataFrame) -> list[str]:
    """Return the budget sheet's month columns: everything except the identifier and lineage columns."""
    return [
        name
        for name in raw_df.columns
        if name.lower() not in FEED_COLUMNS["budget_wide"] + LINEAGE_COLUMNS
    ]


def budget_month(header: str) -> date:
    """Parse a header such as ``mar_24`` or ``Mar-24`` into the first day of that month."""
    match = _MONTH_HEADER.fullmatch(header.strip().lower())
    if match is None:
        raise FeedError(f"the budget column {header!r} does not name a month")
    return date(2000 + int(match[2]), MONTH_NAMES.index(match[1]) + 1, 1)


def budget_cells(raw_df: DataFrame) -> DataFrame:
    """Unpivot the budget sheet to one row per raw cell, with its branch, measure and ``month_column``."""
    headers = budget_month_columns(raw_df)
    cells = F.expr(f"array({', '.join(map(quoted, headers))})").cast("array<string>")
    cells_by_header = map_from_arrays(lit(headers).cast("array<string>"), cells)
    return raw_df.select(
        "branch", "measure", explode(cells_by_header).alias("month_column", "cell")
    )


def stage_budget(raw_df: DataFrame) -> DataFrame:
    """Unpivot and parse the budget sheet, returning one row per non-blank cell.

    A blank cell means the month has no budget. Unparseable cells (with a null amount) and duplicate rows
    are retained so that data quality checks can flag them.
    """
    map_entries = (
        f"'{header}', '{budget_month(header)}'"
        for header in budget_month_columns(raw_df)
    )
    month_by_header = F.expr(f"map({', '.join(map_entries)})").cast("map<string, date>")
    budget_df = (
        budget_cells(raw_df)
        .where(tidy("cell").isNotNull())
        .select(
            clean_branch_code("branch").alias("branch_code"),
            month_by_header[col("month_column")].alias("month_start"),
            tidy("measure").alias("measure"),
            read_amount("cell").alias("budget_amount"),
        )
    )
    return budget_df.dropna(subset=["branch_code", "measure"])


def stage_control_totals(raw_df: DataFrame) -> DataFrame:
    """Parse the finance control totals and derive each period's fiscal year, e.g. ``FY27`` from ``FY27 H1``."""
    return raw_df.select(
        "period",
        clean_code("period").substr(1, 4).alias("fiscal_year"),
        read_amount("net_sales_excl_vat").alias("finance_sales"),
        read_amount("gross_profit").alias("finance_gross_profit"),
        read_amount("ebitda").alias("finance_ebitda"),
    )
