"""Global row ranking without shuffling all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillmart.llm.lineage import Materializer, settled

# ``monotonically_increasing_id`` stores the row index within a partition in the lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], materialize: Materializer = settled
) -> DataFrame:
    """Add ``rank``, the zero-based global row number in the given order. Ties are broken arbitrarily.

    Rows are range-partitioned on all sort columns, so a skewed value in the first column is split across partitions
    by the later ones. The input is read twice, once to sample the range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    indexed_df = materialize(
        sorted_df.withColumns({"part": spark_partition_id(), "rank": row_index})
    )
    offset_df = with_partition_offset(indexed_df, lit(1))
    return offset_df.select(
        *df.columns, (col("before_part") + col("rank")).alias("rank")
    )


def with_partition_offset(df: DataFrame, amount: Column) -> DataFrame:
    """Add ``before_part``, the sum of ``amount`` over all rows with a smaller ``part``.

    ``part`` is a partition id, so the unpartitioned window and the broadcast only hold one row per partition.
    """
    totals = df.groupBy("part").agg(F.sum(amount).alias("total"))
    offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    return df.join(
        broadcast(totals.select("part", offset.alias("before_part"))), "part"
    )
