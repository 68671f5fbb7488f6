"""Exact top-k inner product search over vectors bucketed by norm.

Vectors are sorted by norm and split into size-bounded buckets (the ``shelf`` column). Each query first searches the
highest-norm bucket to get a score threshold, then searches only the buckets whose norms are large enough to reach it.
A task holds one query block and one bucket, and prunes further within that bucket using ``norm_buckets``.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillmart.errors import TillmartError
from tillmart.llm.lineage import settled, get_shuffle_partitions, workspace
from tillmart.llm.norm_buckets import (
    BUCKET_VECTORS,
    EPSILON,
    Vectors,
    find_top_k_matches,
)
from tillmart.llm.ordering import with_rank
from tillmart.llm.tasks import Columns, map_group_pairs
from tillmart.operators.joins import reset_partitioning

# Maximum number of vector components per bucket, and the approximate limit per query block.
SHELF_COMPONENTS = 2**21

_QUERY_BATCH_SIZE = 1024
_MIN_SCORE = -(2**63)


def top_k_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go to the smaller id,
    and a query never matches its own id. Rows with a null id, vector or component are dropped. Ids are deduplicated,
    keeping the lexicographically smallest vector. Vectors are zero-padded to a common dimension. If either input is
    empty, so is the result. Raises ``TillmartError`` if the norms are so large that a score could overflow 64 bits.
    """
    spark = vectors.sparkSession
    with workspace(spark) as materialise:
        queries, vectors = materialise(_prepare_vectors(queries)), materialise(
            _prepare_vectors(vectors)
        )
        query_count, query_dimension, max_query_norm = _get_vector_stats(queries)
        vector_count, vector_dimension, max_vector_norm = _get_vector_stats(vectors)
        if max_query_norm * max_vector_norm * (1 + EPSILON) >= 2**63:
            raise TillmartError(
                "the vectors are too long for their products to fit 64 bits"
            )
        dimension = max(query_dimension, vector_dimension, 1)
        max_rows = max(SHELF_COMPONENTS // dimension, 1)
        bucket_size = min(
            max_rows, max(BUCKET_VECTORS, vector_count // get_shuffle_partitions(spark))
        )

        ranked = with_rank(vectors, [desc("norm"), "vec_id"], materialise)
        bucketed = ranked.withColumn(
            "shelf", call_function("div", col("rank"), lit(bucket_size))
        )
        queries = queries.withColumn(
            "block", pmod(xxhash64("vec_id"), lit(query_count // max_rows + 1))
        )
        search = partial(_search_buckets, shelved=bucketed, dimension=dimension, k=k)

        default_threshold = {
            "bar_score": lit(_MIN_SCORE),
            "bar_id": lit(0).cast("long"),
        }
        initial = materialise(
            search(
                queries.withColumns({"shelf": lit(0).cast("long"), **default_threshold})
            )
        )
        queries = queries.join(_get_score_thresholds(initial, k), "vec_id", "left")
        queries = queries.withColumns(
            {name: coalesce(name, value) for name, value in default_threshold.items()}
        )
        remaining = search(
            _assign_queries_to_buckets(
                queries, bucketed, math.ceil(vector_count / bucket_size)
            )
        )
        matches = initial.union(remaining).select(
            "query_id", _rank().alias("rank"), "vec_id", "score"
        )
        return settled(matches.where(col("rank") <= k))


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each component of a float vector to ``floor(scale * x)``. Non-finite components become null."""
    return transform(
        embedding, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = typed.where(isnotnull("vec_id") & forall("vector", isnotnull))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        valid.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("norm", sqrt(squared_norm))
    )


def _get_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    count, dimension, max_norm = vectors.agg(
        F.count("*"), F.max(size("vector")), F.max("norm")
    ).first()
    return count, dimension or 0, max_norm or 0.0


def _rank() -> Column:
    return row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )


def _get_score_thresholds(matches: DataFrame, k: int) -> DataFrame:
    """Return the k-th best match for each query with at least ``k`` matches."""
    kth_matches = matches.withColumn("rank", _rank()).where(col("rank") == k)
    return kth_matches.select("query_id", "score", "vec_id").toDF(
        "vec_id", "bar_score", "bar_id"
    )


def _assign_queries_to_buckets(
    queries: DataFrame, shelved: DataFrame, num_buckets: int
) -> DataFrame:
    """Pair each query with every bucket after the first whose score upper bound reaches the query's threshold."""
    max_norms = (
        shelved.where(col("shelf") > 0)
        .groupBy("shelf")
        .agg(F.max("norm").alias("longest"))
    )
    candidates = queries.withColumn(
        "shelf", explode(sequence(lit(0), lit(num_buckets).cast("long")))
    )
    can_reach_threshold = col("norm") * col("longest") * (1 + EPSILON) >= col(
        "bar_score"
    )
    return candidates.join(reset_partitioning(max_norms), "shelf").where(
        can_reach_threshold
    )


def _search_buckets(
    visits: DataFrame, shelved: DataFrame, dimension: int, k: int
) -> DataFrame:
    keys = ["block", "shelf"]
    distinct_keys = visits.select(*keys).distinct().toDF(*keys)
    vectors = shelved.join(distinct_keys, "shelf").select(*keys, "vec_id", "vector")
    search_cell = partial(_search_cell, dimension=dimension, k=k)
    queries = visits.select(*keys, "vec_id", "vector", "bar_score", "bar_id")
    return map_group_pairs(
        queries, vectors, keys, search_cell, "query_id long, vec_id long, score long"
    )


def _search_cell(
    block: pa.RecordBatch, shelf: pa.RecordBatch, dimension: int, k: int
) -> Columns:
    vectors = Vectors.from_lists(shelf["vec_id"], shelf["vector"], dimension)
    matches = []
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        batch = block.slice(start, _QUERY_BATCH_SIZE)
        queries = Vectors.from_lists(batch["vec_id"], batch["vector"], dimension)
        rows, ids, scores = find_top_k_matches(
            queries,
            batch["bar_score"].to_numpy(),
            batch["bar_id"].to_numpy(),
            vectors,
            k,
        )
        matches.append((queries.ids[rows], ids, scores))
    return dict(zip(("query_id", "vec_id", "score"), np.hstack(matches)))
