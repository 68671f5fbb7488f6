"""Frequent itemset mining for market basket analysis, using Apriori.

Itemsets grow by one item per pass over the baskets. Candidates are generated by self-joining the frequent
itemsets and pruned unless all their subsets are frequent. Each task encodes a batch of baskets as one bitmap
per item and counts support by intersecting the bitmaps, so a large basket such as a catering order is never
expanded into its subsets, and task memory does not grow with the number of baskets. MLlib's FP-growth would
hold all distinct baskets containing an item in a single task's FP-tree.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    get,
    lit,
    pmod,
    product,
    xxhash64,
)

from tillmart.catalog import Source, open_tables
from tillmart.measures import entries
from tillmart.operators.joins import broadcast_if_few_rows
from tillmart.operators.reshape import union_by_name
from tillmart.operators.summing import total
from tillmart.sources.scratch import checkpoint_frame, temporary_table

# Approximate number of candidate itemsets per broadcast. More candidates require additional scans of the baskets.
CANDIDATES_PER_SCAN = 1_000_000

_CANDIDATE_BATCH_SIZE = 2048

Batches = Iterator[pa.RecordBatch]


def frequent_item_sets(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 5,
    min_support_pct: float = 0.05,
) -> DataFrame:
    """Return all itemsets of two or more items that meet the minimum support, with their support and lift."""
    sales_lines = entries.sales(open_tables(spark, source)).where(entries.is_sale())
    basket_items = (
        sales_lines.groupBy("txn_id")
        .agg(collect_set("item_code").alias("items"))
        .select("items")
    )
    with temporary_table(basket_items) as baskets:
        basket_count = baskets.count()
        threshold = max(
            min_baskets, math.ceil(basket_count * Fraction(str(min_support_pct)) / 100)
        )
        itemsets = union_by_name(_iter_frequent_itemsets(baskets, threshold))

    support = col("baskets") / basket_count
    item_support = itemsets.where(F.size("items") == 1).select(
        get("items", 0).alias("item"), support.alias("item_share")
    )
    exploded_itemsets = itemsets.where(F.size("items") > 1).withColumn(
        "item", explode("items")
    )
    grouped_itemsets = exploded_itemsets.join(
        broadcast_if_few_rows(item_support), "item"
    ).groupBy("items", "baskets")
    return grouped_itemsets.agg(product("item_share").alias("chance")).select(
        array_join("items", "|").alias("item_set"),
        F.size("items").alias("set_size"),
        "baskets",
        (support * 100).alias("support_pct"),
        (support / col("chance")).alias("lift"),
    )


def _iter_frequent_itemsets(baskets: DataFrame, threshold: int) -> Iterator[DataFrame]:
    """Yield frequent itemsets by increasing size, with sorted ``items`` and the support count in ``baskets``."""
    counts = baskets.select(explode("items").alias("item")).selectExpr(
        "array(item) as items", "1 as baskets"
    )
    frequent = checkpoint_frame(
        total(counts, ["items"], "baskets").where(col("baskets") >= threshold)
    )
    for size in itertools.count(2):
        yield frequent
        candidates = checkpoint_frame(_generate_candidates(frequent, size))
        num_buckets = math.ceil(candidates.count() / CANDIDATES_PER_SCAN)
        if not num_buckets:
            return
        eligible_baskets, bucket = baskets.where(F.size("items") >= size), pmod(
            xxhash64("items"), lit(num_buckets)
        )
        frequent = union_by_name(
            _filter_frequent_candidates(
                eligible_baskets, candidates.where(bucket == i), size, threshold
            )
            for i in range(num_buckets)
        )


def _generate_candidates(frequent: DataFrame, size: int) -> DataFrame:
    """Generate candidate itemsets of ``size`` items whose subsets of ``size - 1`` items are all frequent.

    Each candidate combines two frequent itemsets that differ only in their last item. The rows per join key (the
    shared prefix) are bounded by the number of frequent items, which is at most the mean basket size divided by
    the minimum support, regardless of the number of baskets.
    """
    split_itemsets = frequent.select(
        F.slice("items", 1, size - 2).alias("stem"),
        element_at("items", -1).alias("last"),
    )
    pairs = split_itemsets.join(
        split_itemsets.withColumnRenamed("last", "next"), "stem"
    ).where("last < next")
    candidates = pairs.select(concat("stem", array("last", "next")).alias("items"))
    subsets = candidates.selectExpr(
        "items",
        "explode(transform(items, item -> array_remove(items, item))) as subset",
    )
    frequent_subset_counts = (
        subsets.join(frequent.select(col("items").alias("subset")), "subset")
        .groupBy("items")
        .count()
    )
    return frequent_subset_counts.where(col("count") == size).select("items")


def _filter_frequent_candidates(
    baskets: DataFrame, candidates: DataFrame, size: int, threshold: int
) -> DataFrame:
    """Count support for one bucket of candidates in a single scan and return those that meet the threshold.

    The broadcast is destroyed before the next bucket is collected, to bound memory use.
    """
    broadcast_candidates = baskets.sparkSession.sparkContext.broadcast(
        candidates.toArrow()["items"].combine_chunks().flatten().dictionary_encode()
    )
    counts = baskets.mapInArrow(
        _make_support_counter(broadcast_candidates, size),
        "items array<string>, baskets bigint",
    )
    frequent = checkpoint_frame(
        total(counts, ["items"], "baskets").where(col("baskets") >= threshold)
    )
    broadcast_candidates.destroy()
    return frequent


def _make_support_counter(
    candidates: Broadcast, size: int
) -> Callable[[Batches], Batches]:
    def count_support(batches: Batches) -> Batches:
        item_codes = candidates.value.dictionary
        itemsets = candidates.value.indices.to_numpy().reshape(-1, size)
        counts = np.zeros(len(itemsets), np.int64)
        for batch in batches:
            # One bitmap row per item, plus a final catch-all row for items not in any candidate.
            membership = np.zeros(
                (len(item_codes) + 1, 64 * math.ceil(len(batch) / 64)), bool
            )
            item_indices = pc.index_in(
                pc.list_flatten(batch["items"]), item_codes
            ).fill_null(len(item_codes))
            membership[
                item_indices.to_numpy(),
                pc.list_parent_indices(batch["items"]).to_numpy(),
            ] = True
            bitmaps = np.packbits(membership, axis=1).view(np.uint64)
            for start in range(0, len(itemsets), _CANDIDATE_BATCH_SIZE):
                chunk = slice(start, start + _CANDIDATE_BATCH_SIZE)
                intersections = np.bitwise_and.reduce(bitmaps[itemsets[chunk].T])
                counts[chunk] += np.bitwise_count(intersections).sum(
                    axis=1, dtype=np.int64
                )
        matched_itemsets = pa.FixedSizeListArray.from_arrays(
            item_codes.take(itemsets[counts > 0].ravel()), size
        )
        yield pa.record_batch(
            {
                "items": matched_itemsets.cast(pa.list_(pa.string())),
                "baskets": counts[counts > 0],
            }
        )

    return count_support
