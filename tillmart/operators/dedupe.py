"""Deterministic deduplication to one row per key.

Both implementations deduplicate map-side before the shuffle, so even a hot key covering a third of the table
shuffles only one row per input split.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted ascending by the ``order_by`` columns with nulls last.

    Spark plans a filter on the first row number as a ``WindowGroupLimit`` on each side of the shuffle.
    """
    order_clause = ", ".join(f"{name} nulls last" for name in order_by)
    row_number_expr = f"row_number() over (partition by {', '.join(keys)} order by {order_clause}) as copy_no"
    return (
        df.selectExpr(*keys, *order_by, row_number_expr)
        .where("copy_no = 1")
        .drop("copy_no")
    )


def deduplicate_with_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    nullable: Collection[str],
) -> DataFrame:
    """Like ``deduplicate``, but add each key's row count as ``copies``. Counting requires a slower aggregation."""
    grouped_df = df.groupBy(*keys).agg(
        F.min(sort_key(order_by, nullable)).alias("least"), count("*").alias("copies")
    )
    return grouped_df.select(*keys, *(f"least.{name}" for name in order_by), "copies")


def sort_key(order_by: Sequence[str], nullable: Collection[str]) -> Column:
    """Build a struct that sorts by the ``order_by`` columns from left to right with nulls last.

    Structs sort nulls first, so each ``nullable`` column is preceded by an is-null flag.
    """
    fields = (
        f"{name} is null as {name}_is_null, {name}" if name in nullable else name
        for name in order_by
    )
    return expr(f"struct({', '.join(fields)})")
