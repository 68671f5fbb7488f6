"""Data quality rules for the star schema. Each function identifies the rows that violate one rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
)

from tillmart.functions.fiscal import month_start
from tillmart.measures import entries
from tillmart.operators.counting import find_duplicate_numbers, count_rows
from tillmart.operators.joins import with_summary_columns, find_unmatched_keys
from tillmart.operators.reshape import explode_variants, union_by_name
from tillmart.schemas import DIMENSIONS, KEYS, LINE_KEY
from tillmart.sources.scratch import checkpoint_frame
from tillmart.staging.till_lines import REFUND, SALE
from tillmart.tables import Tables

# For each fact table, maps each dimension to the foreign key column that references it.
_LINE_FOREIGN_KEYS = {
    "dim_branch": "branch_code",
    "dim_item": "item_code",
    "dim_date": "txn_date",
}
FOREIGN_KEYS = {
    "fact_sales": _LINE_FOREIGN_KEYS,
    "fact_voids": _LINE_FOREIGN_KEYS,
    "fact_opex": {
        "dim_branch": "branch_code",
        "dim_account": "account_code",
        "dim_date": "month_start",
    },
    "fact_budget": {"dim_branch": "branch_code", "dim_date": "month_start"},
}

# A branch's budget has a row for sales and a row for gross profit.
BUDGET_ROWS_PER_MONTH = 2

_BRANCH_MONTH = ["branch_code", "month_start"]


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Return the foreign key values with no matching dimension row, and the number of ``fact_rows`` for each.

    Each fact table is scanned once and aggregated to distinct keys before any join, so hot keys cause no skew.
    """
    sources = [
        (fact, tables[fact].withColumn("fact_rows", lit(1)), dict(foreign_keys))
        for fact, foreign_keys in FOREIGN_KEYS.items()
    ]
    if "sales_days" in tables:
        fact, _, line_foreign_keys = sources[0]
        daily_foreign_keys = {
            name: line_foreign_keys.pop(name) for name in ("dim_branch", "dim_date")
        }
        sources.append(
            (
                fact,
                tables.sales_days.withColumnRenamed("sales_rows", "fact_rows"),
                daily_foreign_keys,
            )
        )
    fact_key_dfs = []
    for fact, df, foreign_keys in sources:
        key_exprs = {
            name: {"missing_value": col(column).cast("string")}
            for name, column in foreign_keys.items()
        }
        key_values = explode_variants(df, "dimension_name", key_exprs)
        fact_key_dfs.append(
            key_values.select(
                lit(fact).alias("fact_name"),
                "dimension_name",
                "missing_value",
                "fact_rows",
            )
        )
    dimensions = {
        name: tables.item_codes if name == "dim_item" else tables[name]
        for name in DIMENSIONS
    }
    dim_key_dfs = (
        df.select(lit(name), col(*KEYS[name]).cast("string"))
        for name, df in dimensions.items()
    )
    dim_keys = union_by_name(
        df.toDF("dimension_name", "missing_value") for df in dim_key_dfs
    )
    key_counts = (
        union_by_name(fact_key_dfs)
        .groupBy("fact_name", *dim_keys.columns)
        .agg(F.sum("fact_rows").alias("fact_rows"))
    )
    return find_unmatched_keys(key_counts, dim_keys, dim_keys.columns)


def count_duplicate_lines(check_name: str, lines: DataFrame) -> DataFrame:
    """Count duplicate POS lines by transaction and line number, excluding the first occurrence of each."""
    return count_rows(
        check_name, find_duplicate_numbers(lines, *LINE_KEY), col("surplus")
    )


def has_wrong_sign() -> Column:
    """Flag sales that are not positive and refunds that are not negative. A zero amount (free item) is allowed."""
    txn_type = col("txn_type")
    qty = col("qty")
    net_sales = col("net_sales_excl")
    return ((txn_type == SALE) & ((qty <= 0) | (net_sales < 0))) | (
        (txn_type == REFUND) & ((qty >= 0) | (net_sales > 0))
    )


def is_outside_lifetime() -> Column:
    """Flag lines dated before their branch's ``open_date`` or after its ``close_date``."""
    return (col("txn_date") < col("open_date")) | (col("txn_date") > col("close_date"))


def missing_months(tables: Tables) -> DataFrame:
    """Return the months within the overall sales date range in which an open branch lacks sales or ledger rows."""
    sales = entries.with_calendar_periods(
        tables, tables.sales_days if "sales_days" in tables else tables.sales_lines
    )
    sales_months = checkpoint_frame(sales.select(_BRANCH_MONTH).distinct())
    month_range = sequence(
        F.min("month_start"), F.max("month_start"), expr("interval 1 month")
    )
    open_months = _open_months(
        tables.dim_branch, sales_months.agg(month_range.alias("months"))
    )
    actual_df = union_by_name(
        df.select(*_BRANCH_MONTH, lit(name).alias("missing"))
        for name, df in (("sales", sales_months), ("ledger", tables.fact_opex))
    )
    expected_df = open_months.withColumn("missing", explode(lit(["sales", "ledger"])))
    return expected_df.join(actual_df, actual_df.columns, "left_anti")


def budget_mismatches(budget: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the budget months in which a branch is open but not budgeted, or budgeted but not open."""
    open_months = _open_months(
        branches, budget.agg(collect_set("month_start").alias("months"))
    )
    combined_df = union_by_name(
        [
            open_months.withColumn("is_open", lit(True)),
            budget.withColumn("is_open", lit(False)),
        ]
    )
    branch_months = combined_df.groupBy(_BRANCH_MONTH).agg(
        bool_or("is_open").alias("is_open"),
        count_if(~col("is_open")).alias("budget_rows"),
    )
    problem = when(col("is_open"), "not_budgeted").otherwise("not_open")
    mismatches = branch_months.where(
        col("is_open") != (col("budget_rows") == BUDGET_ROWS_PER_MONTH)
    )
    return mismatches.select(*_BRANCH_MONTH, problem.alias("problem"), "budget_rows")


def _open_months(branches: DataFrame, months_df: DataFrame) -> DataFrame:
    """Return the months in which each branch was open for at least one day.

    ``months_df`` is a single-row DataFrame whose ``months`` array holds the candidate months.
    """
    month = col("month_start")
    is_open = (month >= month_start("open_date")) & (
        isnull("close_date") | (month <= col("close_date"))
    )
    return (
        with_summary_columns(branches, months_df)
        .withColumn("month_start", explode("months"))
        .where(is_open)
        .select(_BRANCH_MONTH)
    )
