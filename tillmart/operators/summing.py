"""Grouped sums and per-row peer group totals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tillmart.operators.joins import broadcast_if_few_rows
from tillmart.sources.scratch import checkpoint_frame


def total(df: DataFrame, keys: Iterable[Column | str], *amount_cols: str) -> DataFrame:
    """Sum the amount columns by key, preserving their names."""
    return df.groupBy(*keys).agg(*sum_columns(*amount_cols))


def sum_columns(*amount_cols: str) -> list[Column]:
    return [expr(f"sum({name}) as {name}") for name in amount_cols]


def sum_where(condition: Column, amount_col: str) -> Column:
    """Sum ``amount_col`` over rows matching the condition. The result is null if no rows match."""
    return F.sum(when(condition, col(amount_col)))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *amount_cols: str
) -> DataFrame:
    """Add ``group_<amount>`` columns with each amount's sum over all rows sharing the same non-null keys.

    A window function would move an entire group, such as all branches in a year, into a single task.
    Instead, the groups are aggregated in parallel and joined back.
    """
    checkpointed_df = checkpoint_frame(df)
    totals_df = checkpointed_df.groupBy(*keys).agg(
        *(F.sum(name).alias(f"group_{name}") for name in amount_cols)
    )
    return checkpointed_df.join(broadcast_if_few_rows(totals_df), list(keys), "left")


def group_total_excluding_row(amount_col: str) -> Column:
    """Return the group total excluding the current row. Requires ``with_group_totals`` to be applied first."""
    return col(f"group_{amount_col}") - col(amount_col)
