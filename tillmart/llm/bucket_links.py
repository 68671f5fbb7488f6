"""Cluster similar weighted sets in LSH buckets into connected components without enumerating all candidate pairs.

Each member of a bucket is first compared only with the bucket's *pivot*. This resolves any bucket whose members
all end up in one component, regardless of its size. Members outside the pivot's component (``is_stray``) are
then compared with the rest of their buckets in tiles of bounded size, emitting only edges that connect two
components. The result is equivalent to verifying every pair in every bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillmart.llm.arrays import find_sorted_indices, from_binary_array
from tillmart.llm.components import connected_components, with_root
from tillmart.llm.lineage import Materializer, get_shuffle_partitions
from tillmart.llm.tasks import Columns, map_groups, map_slices
from tillmart.operators.joins import reset_partitioning

# ``elements`` is sorted and holds only elements that may occur in another set; ``weight`` is the full set's total.
# The lower its ``pivot_rank``, the more of a bucket's members a set is expected to be similar to.
SET_SCHEMA = "node long, elements binary, weights binary, weight double, pivot_rank double, buckets array<long>"

TILE_SETS = 128
TILE_BYTES = 4 * 1024 * 1024

_SET_COLUMNS = ("elements", "weights", "weight")
_LINK_SCHEMA = "one long, other long"


def find_similarity_components(
    sets: DataFrame, threshold: float, materialize: Materializer
) -> DataFrame:
    """Return ``node`` and ``root``, connecting sets that share a bucket and meet the weighted Jaccard threshold."""
    members = materialize(_get_bucket_members(sets))
    components = connected_components(
        _find_pivot_edges(members, sets, threshold), materialize
    )
    unresolved = materialize(_get_unresolved_members(members, components))
    tiles = materialize(_assign_tiles(unresolved, sets))
    return connected_components(
        components.union(_find_remaining_edges(unresolved, tiles, sets, threshold)),
        materialize,
    )


def _get_bucket_members(sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``pivot`` and ``node`` for each non-pivot member of a bucket."""
    members = sets.select(explode("buckets").alias("bucket"), "node", "pivot_rank")
    pivot = F.min(struct("pivot_rank", "node"))
    pivots = members.groupBy("bucket").agg(
        pivot.alias("pivot"), count("*").alias("members")
    )
    joined = members.join(
        reset_partitioning(pivots.where(col("members") > 1)), "bucket"
    )
    return joined.where(col("node") != col("pivot.node")).select(
        "bucket", "pivot", "node"
    )


def _find_pivot_edges(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    return map_slices(
        _with_pivot_sets(members, sets),
        partial(_verified, threshold=threshold),
        _LINK_SCHEMA,
    )


def _with_pivot_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the distinct pairs of member (``one``) and pivot (``other``), joined to both of their sets.

    The join is salted to avoid skew: a hot pivot is replicated per salt so that no task gets all its members' sets.
    """
    pairs = members.select(
        col("node").alias("one"), col("pivot.node").alias("other")
    ).distinct()
    num_salts = least(
        ceil(count("*") / TILE_SETS), lit(get_shuffle_partitions(members.sparkSession))
    )
    pivots = reset_partitioning(pairs.groupBy("other").agg(num_salts.alias("parts")))
    set_structs = sets.select("node", struct(*_SET_COLUMNS))
    salted_pairs = pairs.join(pivots, "other").select(
        "one", "other", pmod(xxhash64("one"), "parts").alias("part")
    )
    all_salts = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    salted_pivots = pivots.join(set_structs.toDF("other", "other_set"), "other").select(
        "other", "other_set", all_salts
    )
    return salted_pairs.join(set_structs.toDF("one", "one_set"), "one").join(
        salted_pivots, ["other", "part"]
    )


def _verified(pairs: pa.RecordBatch, threshold: float) -> Columns:
    similarities = np.array(
        list(
            map(
                _weighted_jaccard,
                pairs["one_set"].to_pylist(),
                pairs["other_set"].to_pylist(),
            )
        )
    )
    return {
        side: pairs[side].filter(similarities >= threshold) for side in ("one", "other")
    }


def _weighted_jaccard(one: dict, other: dict) -> float:
    indices = find_sorted_indices(
        np.frombuffer(one["elements"], np.uint64),
        np.frombuffer(other["elements"], np.uint64),
    )
    min_weights = np.minimum(
        np.frombuffer(one["weights"], np.float32)[indices],
        np.frombuffer(other["weights"], np.float32),
    )
    intersection = min_weights[indices >= 0].sum(dtype=np.float64)
    return intersection / (one["weight"] + other["weight"] - intersection)


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the buckets whose non-pivot members span multiple components, adding ``root`` and ``is_stray``."""
    members = with_root(members, components, "node", "root")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("is_mixed"))
        .where("is_mixed")
    )
    members = members.join(reset_partitioning(mixed_buckets), "bucket").withColumn(
        "pivot_node", col("pivot.node")
    )
    members = with_root(members, components, "pivot_node", "pivot_root")
    return members.select(
        "bucket",
        "pivot",
        "node",
        "root",
        (col("root") != col("pivot_root")).alias("is_stray"),
    )


def _assign_tiles(unresolved: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each unresolved node to a tile, returning ``node``, ``root`` and ``tile``.

    Sets are tiled by pivot, regardless of the LSH band, so two sets that share many buckets still map to a single
    tile pair.
    """
    group_key = xxhash64(F.min("pivot"), bool_or("is_stray"))
    nodes = unresolved.groupBy("node", "root").agg(group_key.alias("home"))
    nodes = nodes.join(sets.select("node", length("elements").alias("bytes")), "node")
    num_tiles = ceil(greatest(count("*") / TILE_SETS, F.sum("bytes") / TILE_BYTES))
    nodes = nodes.join(
        reset_partitioning(nodes.groupBy("home").agg(num_tiles.alias("parts"))), "home"
    )
    return nodes.select(
        "node", "root", xxhash64("home", pmod(xxhash64("node"), "parts")).alias("tile")
    )


def _find_remaining_edges(
    unresolved: DataFrame, tiles: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    bucket_tiles = (
        unresolved.join(tiles, "node")
        .groupBy("bucket", "tile")
        .agg(bool_or("is_stray").alias("has_stray"))
    )
    unmatched_tiles = bucket_tiles.where("has_stray").select(
        "bucket", col("tile").alias("stray_tile")
    )
    pair_columns = least("tile", "stray_tile").alias("first_tile"), greatest(
        "tile", "stray_tile"
    ).alias("second_tile")
    tile_pairs = (
        bucket_tiles.join(unmatched_tiles, "bucket").select(*pair_columns).distinct()
    )
    exploded_pairs = tile_pairs.withColumn(
        "tile", explode(array_distinct(array(*tile_pairs.columns)))
    )
    members = exploded_pairs.join(
        tiles.join(sets.select("node", *_SET_COLUMNS), "node"), "tile"
    )
    # Tile pairs vary in size, so range partitioning balances row counts better than hash partitioning.
    members = members.repartitionByRange(*tile_pairs.columns)
    return map_groups(
        members,
        tile_pairs.columns,
        partial(_find_spanning_edges, threshold=threshold),
        _LINK_SCHEMA,
    )


def _find_spanning_edges(cell: pa.RecordBatch, threshold: float) -> Columns:
    """Compare each set in the first tile with all sets in the tile pair (``cell``). Emit fewer edges than sets."""
    elements, offsets = from_binary_array(cell["elements"], np.uint64)
    weights, _ = from_binary_array(cell["weights"], np.float32)
    unique_elements, element_ids = np.unique(elements, return_inverse=True)
    total_weights = cell["weight"].to_numpy()
    roots = cell["root"].to_numpy().copy()
    edges = {"one": [], "other": []}
    for row in np.flatnonzero(cell["tile"].to_numpy() == cell["first_tile"].to_numpy()):
        row_slice = slice(offsets[row], offsets[row + 1])
        dense_weights = np.zeros(len(unique_elements), np.float32)
        dense_weights[element_ids[row_slice]] = weights[row_slice]
        intersections = np.add.reduceat(
            np.minimum(dense_weights[element_ids], weights),
            offsets[:-1],
            dtype=np.float64,
        )
        is_similar = (
            intersections / (total_weights[row] + total_weights - intersections)
            >= threshold
        )
        for root in np.unique(roots[is_similar & (roots != roots[row])]):
            edges["one"].append(roots[row])
            edges["other"].append(root)
            roots[roots == root] = roots[row]
    return edges
