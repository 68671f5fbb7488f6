"""Effective-dated values: building date ranges from a change history and joining them to facts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit

from tillmart.operators.joins import broadcast_if_small

OPEN_END = date(9999, 12, 31)


def with_effective_to(history_df: DataFrame, key: str) -> DataFrame:
    """Add ``effective_to``: the key's next ``effective_from``, or ``OPEN_END`` for its latest record."""
    next_effective_from = lead("effective_from").over(
        Window.partitionBy(key).orderBy("effective_from")
    )
    return history_df.withColumn(
        "effective_to", coalesce(next_effective_from, lit(OPEN_END))
    )


def join_as_of(
    facts_df: DataFrame, ranges_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left join each fact row to the values effective on its date. Unmatched rows get nulls.

    A key's ranges are half-open and do not overlap, so the fact row count is preserved. The plan is
    an equi-join on the key with the dates as a residual condition.
    """
    join_condition = (
        (col(key) == col("range_key"))
        & (col(date_col) >= col("effective_from"))
        & (col(date_col) < col("effective_to"))
    )
    lookup_df = broadcast_if_small(ranges_df.withColumnRenamed(key, "range_key"))
    return facts_df.join(lookup_df, join_condition, "left").drop(
        "range_key", "effective_from", "effective_to"
    )
