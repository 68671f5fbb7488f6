"""Top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task keeps only ``n`` rows, which avoids a global sort."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
