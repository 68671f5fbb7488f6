"""Named counts computed concurrently across multiple tables.

A *count DataFrame* has the columns ``name`` and ``n``. Summing ``n`` by ``name`` gives the final counts.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    lit,
    shiftright,
    zeroifnull,
)

from tillmart.operators.concurrency import run_concurrently


def count_rows(
    name: Column | str, df: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Return a count DataFrame in which each input row contributes ``weight`` to ``name``."""
    return df.select(lit(name).alias("name"), lit(weight).cast("long").alias("n"))


def sum_counts(df: DataFrame, count_exprs: Mapping[str, Column]) -> DataFrame:
    """Sum several named count expressions in a single pass."""
    totals_df = df.agg(*(F.sum(expr).alias(name) for name, expr in count_exprs.items()))
    return totals_df.unpivot([], list(count_exprs), "name", "n")


def count_total_mismatch(
    name: str, left_df: DataFrame, right_df: DataFrame, amount_col: str
) -> DataFrame:
    """Count one mismatch if the sum of an exact numeric column differs between two DataFrames."""
    signed_df = left_df.select(amount_col).union(right_df.select(-col(amount_col)))
    return count_rows(
        name,
        signed_df.agg(F.sum(amount_col).alias("difference")).where("difference != 0"),
    )


def count_duplicates(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count duplicate rows beyond the first for each key. Null keys are treated as equal."""
    return count_rows(
        name, df.groupBy(*keys).count().where("count > 1"), col("count") - 1
    )


def bitmap_position(number_col: str) -> tuple[Column, Column]:
    """Return the 64-bit word index and bit mask of an integer in a bitmap. Null maps to a separate word."""
    return shiftright(number_col, 6), F.expr(
        f"shiftleft(1L, coalesce({number_col}, 0) & 63)"
    )


def find_duplicate_numbers(df: DataFrame, key: str, number_col: str) -> DataFrame:
    """Return keys with duplicate integers in ``number_col``, with the excess row count in ``surplus``.

    Each key's numbers are packed into a bitmap of 64-bit words, so tasks hold and shuffle one row per word rather
    than per number. A key appears once for each word that has duplicates. Nulls are treated as equal.
    """
    word_index, bit_mask = bitmap_position(number_col)
    duplicate_count = count("*") - bit_count(bit_or(bit_mask))
    words_df = df.groupBy(key, word_index).agg(duplicate_count.alias("surplus"))
    return words_df.where("surplus > 0").select(key, "surplus")


def find_duplicate_numbers_bounded(
    df: DataFrame, key: str, number_col: str, num_partitions: int
) -> DataFrame:
    """Like ``find_duplicate_numbers``, but memory use is independent of the session's scan and shuffle partitioning.

    The scan pre-aggregates one Arrow batch at a time, so a hot key still shuffles only one row per word and batch.
    The words are then hash partitioned into ``num_partitions``, which adaptive execution does not coalesce.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = batch.select(["key", "word_no"])
            key_codes, word_codes = (
                column.dictionary_encode("encode").indices.to_numpy()
                for column in group_keys.columns
            )
            _, first_indices, group_ids, row_counts = np.unique_all(
                key_codes.astype(np.int64) << 32 | word_codes
            )
            words = np.zeros(len(first_indices), np.int64)
            np.bitwise_or.at(words, group_ids, batch["word"].to_numpy())
            yield group_keys.take(first_indices).append_column(
                "word", pa.array(words)
            ).append_column("n", pa.array(row_counts))

    word_index, bit_mask = bitmap_position(number_col)
    bits_df = df.select(
        col(key).alias("key"), word_index.alias("word_no"), bit_mask.alias("word")
    )
    partial_df = bits_df.mapInArrow(
        aggregate_batches, ", ".join([*map(" ".join, bits_df.dtypes), "n bigint"])
    )
    duplicate_count = F.sum("n") - bit_count(bit_or("word"))
    words_df = (
        partial_df.repartition(num_partitions, "key", "word_no")
        .groupBy("key", "word_no")
        .agg(duplicate_count.alias("surplus"))
    )
    return words_df.where("surplus > 0").select(col("key").alias(key), "surplus")


def collect_counts(spark: SparkSession, count_dfs: Iterable[DataFrame]) -> Counter[str]:
    """Collect count DataFrames concurrently, submitting each as soon as it is planned. Missing names count as zero."""
    counts: Counter[str] = Counter()
    total_count = zeroifnull(F.sum("n"))
    for rows in run_concurrently(
        spark, (df.groupBy("name").agg(total_count).collect for df in count_dfs)
    ):
        counts.update(dict(rows))
    return counts
