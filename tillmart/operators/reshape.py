"""Helpers for unioning DataFrames and exploding each row into a small, bounded number of rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to block filter pushdown, which would recompute filtered columns."""
    return df.select(inline(array(struct("*"))))


def explode_variants(
    df: DataFrame, label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Explode each row into one row per variant, adding the variant's columns and its name in ``label_col``.

    This lets a single aggregation cover several levels or periods without rescanning its input.
    """
    structs = [
        struct(
            lit(name).alias(label_col),
            *(value.alias(column) for column, value in columns.items())
        )
        for name, columns in variants.items()
    ]
    return df.select("*", inline(array(*structs)))


def explode_matches(
    df: DataFrame, label_col: str, conditions: Mapping[str | int, Column]
) -> DataFrame:
    """Explode each row into one row per matching condition, with the condition's name in ``label_col``."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    return df.withColumn(label_col, explode(labels)).where(isnotnull(label_col))


def fill_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_cols: Sequence[str],
    periods: Column,
) -> DataFrame:
    """Return one row per key and period in ``periods``, filling gaps with null values.

    ``df`` must have one row per key and period, so each collected series is bounded by the calendar.
    ``periods`` is an array expression evaluated per key, and may use aggregate functions.
    """
    series_df = df.groupBy(*keys).agg(
        map_from_entries(collect_list(struct(period_col, struct(*value_cols)))).alias(
            "series"
        ),
        periods.alias("periods"),
    )
    exploded_df = series_df.select(
        *keys, "series", explode("periods").alias(period_col)
    )
    filled_df = exploded_df.withColumn(
        "found", try_element_at("series", col(period_col))
    )
    return filled_df.select(*keys, period_col, "found.*")
