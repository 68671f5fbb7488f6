"""Group branches for reporting, by hierarchy level and by like-for-like eligibility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tillmart.functions.fiscal import period_last_day
from tillmart.measures.entries import coalesce_unknown
from tillmart.operators.joins import join_dimension
from tillmart.operators.reshape import explode_variants
from tillmart.tables import Tables


def with_branch(tables: Tables, df: DataFrame, *attributes: str) -> DataFrame:
    """Join ``attributes`` from the branch dimension. Unmatched branches get nulls."""
    return join_dimension(df, tables.dim_branch, "branch_code", *attributes)


def explode_levels(df: DataFrame, *levels: str) -> DataFrame:
    """Explode each row into one row per ``level``, with the ``member`` it belongs to at that level."""
    members = {
        "group": lit("All"),
        "region": coalesce_unknown("region"),
        "ownership": coalesce_unknown("ownership"),
        "branch": col("branch_code"),
    }
    return explode_variants(
        df, "level", {level: {"member": members[level]} for level in levels}
    )


def with_period(tables: Tables, df: DataFrame, months: Column | int) -> DataFrame:
    """Add the bounds of the fiscal period of length ``months`` that contains ``month_start``.

    ``period_end`` is capped at the last sale date. Rows in periods that start after that date are dropped.
    """
    last_sale = tables.last_sale.scalar()
    dated = df.withColumn(
        "period_start", tables.settings.calendar.period_start("month_start", months)
    )
    started = dated.where(col("period_start") <= last_sale)
    return started.withColumn(
        "period_end", least(period_last_day("period_start", months), last_sale)
    )


def is_like_for_like() -> Column:
    """Check whether a branch was open from a year before ``period_start`` through ``period_end``."""
    was_open = col("open_date") <= add_months("period_start", -12)
    stayed_open = isnull("close_date") | (col("close_date") >= col("period_end"))
    return coalesce(was_open & stayed_open, lit(False))


def like_for_like_amounts() -> dict[str, Column]:
    """Return ``lfl_sales`` and ``lfl_sales_ly`` expressions, null unless the branch is like-for-like in the period."""
    return {
        f"lfl_{name}": when(is_like_for_like(), col(name))
        for name in ("sales", "sales_ly")
    }


def count_like_for_like(
    branches: DataFrame, periods: DataFrame, *keys: str
) -> DataFrame:
    """Count like-for-like branches as ``lfl_stores`` per period and ``keys``, omitting groups with none.

    ``periods`` must have ``period_start`` and ``period_end``, and at most one row per calendar day.
    Branches are pre-aggregated by open and close date before being paired with every period.
    """
    lifetimes = branches.groupBy(
        *dict.fromkeys([*keys, "open_date", "close_date"])
    ).count()
    all_periods = periods.agg(collect_list(struct(*periods.columns))).scalar()
    eligible = (
        lifetimes.withColumn("periods", all_periods)
        .select("*", inline("periods"))
        .where(is_like_for_like())
    )
    return eligible.groupBy(*keys, *periods.columns).agg(
        F.sum("count").alias("lfl_stores")
    )
