"""Sharding on a consistent-hash ring with virtual nodes and bounded loads (Mirrokni et al., 2018).

Each shard owns several virtual nodes on a ring of 64-bit hashes. A row is assigned to the owner of the first node at
or after its key's hash, overflowing clockwise while that shard is full. Shard row counts differ by at most one.

Rows are assigned in ring order, so the rows of an *arc*, the hash range ending at a node, are contiguous. Allocation
therefore depends only on the row count per arc, and a row's rank determines its shard and slot. Rows with duplicate
keys are assigned first, which co-locates them unless such rows alone fill a shard. Rows are processed only by
built-in Spark functions.
"""

import json
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tillmart.llm.lineage import workspace
from tillmart.llm.ordering import with_rank
from tillmart.operators.joins import reset_partitioning

_RING_START, _RING_END = -(2**63), 2**63 - 1
_ALLOCATION_TYPE = (
    "struct<arc int, first_rank long, rows long, shard int, first_slot long>"
)


def assign_shards(
    df: DataFrame,
    key: Column | str,
    shards: int,
    order_by: Column | str = "doc_id",
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a gapless, 0-based index within the shard), replacing any columns of those names.

    Adding a shard reassigns only slightly more than that shard's share of the rows. Rows with the same key,
    including null, get their slots in ``order_by`` order, and a key whose rows do not fit is split across shards.
    Duplicate rows each get a slot, and empty input returns an empty DataFrame. All columns go through a sort, so
    pass only those that are needed.
    """
    spark = df.sparkSession
    ring = _build_hash_ring(spark, shards, virtual_nodes)
    keyed = df.select(
        struct("*").alias("row"),
        xxhash64(key).alias("position"),
        struct(order_by, monotonically_increasing_id()).alias("turn"),
    )
    with workspace(spark) as materialize:
        flagged = _flag_unique_keys(
            materialize(_assign_arcs(keyed, ring, shards * virtual_nodes))
        )
        ranked = with_rank(flagged, ["is_single", "position", "turn"])
    shard_by_arc = [arc.shard for arc in ring.orderBy("arc").collect()]
    arc_counts = sorted(ranked.groupBy("is_single", "arc").count().collect())
    # The ring size bounds both collected lists and the allocations: two per arc, plus one per shard that fills up.
    allocations = json.dumps(
        list(_allocate_rows_to_shards(arc_counts, shard_by_arc, shards))
    )
    allocations = spark.range(1).select(
        inline(from_json(lit(allocations), f"array<{_ALLOCATION_TYPE}>"))
    )
    offset = col("rank") - col("first_rank")
    allocated = ranked.join(broadcast(allocations), "arc").where(
        (offset >= 0) & (offset < col("rows"))
    )
    assigned = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("first_slot") + offset)
    )
    return allocated.select(assigned.alias("row")).select("row.*")


def _build_hash_ring(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """Return each ``arc`` with its ``first`` and ``last`` position and owning ``shard`` (null for the last arc)."""
    shard = call_function("div", col("id"), lit(virtual_nodes)).cast("int")
    nodes = spark.range(shards * virtual_nodes).select(
        xxhash64(shard, col("id") % virtual_nodes).alias("last"), shard.alias("shard")
    )
    nodes = nodes.union(spark.range(1).select(lit(_RING_END), lit(None)))
    ring_order = Window.orderBy("last", "shard")
    arc_start = coalesce(lag("last").over(ring_order) + 1, lit(_RING_START))
    return nodes.withColumns(
        {"arc": row_number().over(ring_order) - 1, "first": arc_start}
    )


def _assign_arcs(keyed: DataFrame, ring: DataFrame, n_nodes: int) -> DataFrame:
    """Add each row's ``arc``. The ring is binned into equal sectors to turn the range join into an equi-join."""
    shift_bits = 64 - n_nodes.bit_length()
    sectors = sequence(shiftright("first", shift_bits), shiftright("last", shift_bits))
    arcs = broadcast(ring.withColumn("sector", explode(sectors)))
    joined = keyed.withColumn("sector", shiftright("position", shift_bits)).join(
        arcs, "sector"
    )
    return joined.where(col("position").between(col("first"), col("last"))).select(
        *keyed.columns, "arc"
    )


def _flag_unique_keys(keyed: DataFrame) -> DataFrame:
    duplicate_keys = keyed.groupBy("position").count().where(col("count") > 1)
    joined = keyed.join(reset_partitioning(duplicate_keys), "position", "left")
    return joined.select(*keyed.columns, isnull("count").alias("is_single"))


def _allocate_rows_to_shards(
    arc_counts: Iterable[Row], shard_by_arc: Sequence[int | None], shards: int
) -> Iterator[dict]:
    """Allocate each arc's rows to shards in clockwise order, filling each shard up to its capacity."""
    base_capacity, remainder = divmod(
        sum(row_count for _, _, row_count in arc_counts), shards
    )
    loads, rank = [0] * shards, 0
    for _, arc, remaining in arc_counts:
        node = arc
        while remaining:
            shard = shard_by_arc[node % len(shard_by_arc)]
            node += 1
            n_assigned = (
                0
                if shard is None
                else min(remaining, base_capacity + (shard < remainder) - loads[shard])
            )
            if n_assigned:
                yield {
                    "arc": arc,
                    "first_rank": rank,
                    "rows": n_assigned,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
                loads[shard] += n_assigned
                rank += n_assigned
                remaining -= n_assigned
