"""Helpers for joining a large, possibly skewed table to a smaller one."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Measured on compressed input; the in-memory hash table is roughly ten times larger.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 1_000_000

# Up to this compressed input size, shuffling full rows is cheaper than the extra scans or files needed to avoid it.
SHUFFLE_LIMIT_BYTES = 16 * 1024 * 1024

# Maximum number of 64-bit words in the bitmap that ``filter_by_key_bitmap`` broadcasts.
BITMAP_WORDS = 2**22

Keys = Sequence[Column | str]


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and does not trigger a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_sizes(df: DataFrame) -> list[int]:
    """Return the estimated size in bytes of each table that the DataFrame reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]


def is_large(df: DataFrame) -> bool:
    """Return whether any input table exceeds ``SHUFFLE_LIMIT_BYTES``, without triggering a Spark job."""
    return any(size > SHUFFLE_LIMIT_BYTES for size in input_sizes(df))


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(
    df: DataFrame, no_larger_than: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a join side if its estimated size is within the limit.

    A larger side falls back to a shuffle join, where adaptive execution splits the other side's skewed
    partitions. ``no_larger_than`` is a table whose size is an upper bound for ``df``. Use it when the
    optimiser's estimate is unreliable: it estimates a join's size as the product of its inputs.
    """
    bound_df = df if no_larger_than is None else no_larger_than
    return broadcast(df) if fits_broadcast(bound_df) else reset_partitioning(df)


def broadcast_if_few_rows(summary_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow aggregate if its estimated size or row count is within the limit.

    The optimiser estimates an aggregate to be as large as its input, so this falls back to running a count.
    """
    can_broadcast = (
        fits_broadcast(summary_df) or summary_df.count() <= BROADCAST_LIMIT_ROWS
    )
    return broadcast(summary_df) if can_broadcast else reset_partitioning(summary_df)


def reset_partitioning(df: DataFrame) -> DataFrame:
    """Rebalance a join side to discard its existing partitioning.

    Adaptive execution handles skew only if both sides are shuffled for the join, and a side that has
    just been deduplicated on the join key would skip that shuffle.
    """
    return df.hint("rebalance")


def broadcast_periods(periods_df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame bounded by the calendar: at most a few rows per day, regardless of data volume."""
    return broadcast(periods_df)


def join_dimension(
    df: DataFrame, dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Left join attributes from a dimension with one row per key. Unmatched rows get nulls."""
    return df.join(broadcast_if_small(dimension.select(key, *attributes)), key, "left")


def find_unmatched_keys(
    counts: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of an aggregate whose keys are missing from ``reference_df``.

    Avoids an anti join, which Spark would push below the aggregate, joining every fact row instead of one per key.
    """
    lookup_df = reference_df.select(*keys, lit(True).alias("is_listed"))
    return (
        counts.join(lookup_df, list(keys), "left")
        .where(isnull("is_listed"))
        .select(counts.columns)
    )


def filter_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, keys: Keys, words: int = BITMAP_WORDS
) -> DataFrame:
    """Keep all rows whose key is in ``keys_df`` or is a false positive, without shuffling ``df``.

    The keys are hashed into a bitmap of bounded size (a Bloom filter with one hash function). There are
    no false negatives: adding more keys only increases the false positive rate.
    """
    return _join_bitmap(df, keys_df, keys, words, "left_semi")


def exclude_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, keys: Keys, words: int = BITMAP_WORDS
) -> DataFrame:
    """Return exactly the rows that ``filter_by_key_bitmap`` drops."""
    return _join_bitmap(df, keys_df, keys, words, "left_anti")


def _join_bitmap(
    df: DataFrame, keys_df: DataFrame, keys: Keys, words: int, how: str
) -> DataFrame:
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("word_no")).agg(
        bit_or(bit_mask).alias("word")
    )
    is_bit_set = (word_index == col("word_no")) & (
        col("word").bitwiseAND(bit_mask) != 0
    )
    return df.join(broadcast(bitmap_df), is_bit_set, how)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared key columns using null-safe equality."""
    right_keys = {key: f"right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys), join_condition, how
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined_df.drop(*right_keys.values())


def with_summary_columns(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the columns of ``summary_df``, which must have at most one row, to every row using a scalar subquery."""
    summary_struct = summary_df.select(struct(*summary_df.columns)).scalar()
    return df.withColumn("summary", summary_struct).select(*df.columns, "summary.*")
