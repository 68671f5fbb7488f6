"""K-means clustering of branches by product mix.

K-means often converges to a poor local optimum, and MLlib runs only one initialisation per fit. Here many
random starts share each pass over the data, and all but the lowest-cost ones are pruned after a few iterations.
"""

from itertools import count, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    ln,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tillmart.catalog import Source, open_tables
from tillmart.functions.columns import reusable
from tillmart.measures import entries
from tillmart.operators.joins import with_summary_columns, broadcast_if_small
from tillmart.sources.literals import create_small_dataframe
from tillmart.sources.scratch import checkpoint_frame
from tillmart.tables import Tables

NUM_STARTS = 96
NUM_BEST_STARTS = 4
# The fit has converged once an iteration reduces the sum of squared distances by less than this fraction.
TOLERANCE = 1e-6

Centroids = list[list[float]]

_SCHEMA = "branch_code string, sale_lines bigint, segment int, distance double"


class Clustering(NamedTuple):
    """Result of one k-means iteration: the sum of squared distances, the centroids used and the new cluster means."""

    cost: float
    centres: Centroids
    means: Centroids


def branch_segments(
    spark: SparkSession, source: Source, segments: int = 4, min_lines: int = 100
) -> DataFrame:
    """Return each branch's segment and the distance between its category shares and the segment mean.

    Only branches with at least ``min_lines`` sale lines are included. Segments are numbered in order of their
    minimum branch code. Fewer segments than requested are returned only if there are too few distinct profiles.
    """
    profiles = _build_branch_profiles(open_tables(spark, source), min_lines)
    if profiles.isEmpty():
        return create_small_dataframe(spark, [], _SCHEMA)
    centroids = fit_centroids(profiles, segments)
    clusters = _collect_cluster_stats(profiles, [centroids], "branch_code")
    segment_rows = [
        (cluster.centre, segment, cluster.mean)
        for segment, cluster in enumerate(clusters, 1)
    ]
    means = create_small_dataframe(
        spark, segment_rows, "centre int, segment int, mean array<double>"
    )
    distance = expr(f"sqrt({_squared_distance_sql('mean', len(centroids[0]))})").alias(
        "distance"
    )
    assignments = _assign_clusters(profiles, [centroids]).join(
        broadcast_if_small(means), "centre"
    )
    return assignments.select("branch_code", "sale_lines", "segment", distance)


def fit_centroids(profiles: DataFrame, segments: int) -> Centroids:
    """Run Lloyd's algorithm from multiple starts and return the centroids of the lowest-cost clustering."""
    profiles = _with_branch_index(profiles)
    centroid_sets, best = _init_centroids(profiles, segments), None
    for iteration in count():
        clusters_by_start = (
            list(clusters)
            for _, clusters in groupby(
                _collect_cluster_stats(profiles, centroid_sets, "code_no"),
                attrgetter("start"),
            )
        )
        # Discard any start that has an empty cluster.
        candidates = sorted(
            Clustering(
                sum(row.cost for row in clusters),
                centroid_sets[clusters[0].start],
                [row.mean for row in clusters],
            )
            for clusters in clusters_by_start
            if len(clusters) == len(centroid_sets[0])
        )
        if best and (
            not candidates or candidates[0].cost >= best.cost * (1 - TOLERANCE)
        ):
            return best.centres
        best = candidates[0]
        centroid_sets = [
            clustering.means
            for clustering in candidates[
                : max(NUM_BEST_STARTS, NUM_STARTS >> iteration)
            ]
        ]


def _build_branch_profiles(tables: Tables, min_lines: int) -> DataFrame:
    items = (
        entries.sales(tables)
        .where(entries.is_sale())
        .groupBy("branch_code", "item_code")
        .count()
    )
    counts = (
        entries.with_category(tables, items)
        .groupBy("branch_code", "category")
        .agg(F.sum("count").alias("lines"))
    )
    branches = counts.groupBy("branch_code").agg(
        F.sum("lines").alias("sale_lines"),
        map_from_entries(collect_list(struct("category", "lines"))).alias("lines"),
    )
    known_branches = tables.dim_branch.select("branch_code")
    eligible = checkpoint_frame(
        branches.where(col("sale_lines") >= min_lines).join(
            known_branches, "branch_code"
        )
    )
    categories = eligible.select(explode("lines")).agg(
        sort_array(collect_set("key")).alias("categories")
    )
    shares = transform(
        "categories",
        lambda name: coalesce(col("lines")[name], lit(0)) / col("sale_lines"),
    )
    return checkpoint_frame(
        with_summary_columns(eligible, categories).select(
            "branch_code", "sale_lines", shares.alias("profile")
        )
    )


def _with_branch_index(profiles: DataFrame) -> DataFrame:
    """Repartition the profiles across all cores and add a ``code_no`` that increases with the branch code.

    A numeric key allows hash aggregation. Aggregating a code or a profile would sort every branch once per start.
    """
    num_partitions = max(
        profiles.rdd.getNumPartitions(),
        profiles.sparkSession.sparkContext.defaultParallelism,
    )
    ordered = profiles.repartitionByRange(
        num_partitions, "branch_code"
    ).sortWithinPartitions("branch_code")
    return checkpoint_frame(
        ordered.withColumn("code_no", monotonically_increasing_id())
    )


def _init_centroids(profiles: DataFrame, segments: int) -> list[Centroids]:
    """Initialise every start with k-means++, sampling branches in proportion to their squared distance.

    Weighted sampling uses exponential keys derived from a hash of the branch code, so reruns are deterministic.
    """
    centroid_sets: list[Centroids] = [[] for _ in range(NUM_STARTS)]
    for centroid_idx in range(segments):
        if centroid_idx:
            candidates = _assign_clusters(profiles, centroid_sets)
        else:
            candidates = _replicate_per_start(profiles, NUM_STARTS).withColumn(
                "squared_distance", lit(1.0)
            )
        uniform = (
            pmod(xxhash64("branch_code", "start", lit(centroid_idx)), lit(2**52)) + 1
        ) / 2**52
        # An existing centroid has zero distance, so its sampling key is null and it cannot be sampled again.
        sampled_code_no = min_by(
            "code_no", try_divide(-ln(uniform), "squared_distance")
        )
        samples = candidates.groupBy("start").agg(sampled_code_no.alias("code_no"))
        for start, profile in (
            profiles.join(broadcast(samples), "code_no")
            .select("start", "profile")
            .collect()
        ):
            centroid_sets[start].append(profile)
    return centroid_sets


def _collect_cluster_stats(
    profiles: DataFrame, centroid_sets: list[Centroids], code: str
) -> list[Row]:
    """Collect each cluster's ``cost`` and ``mean``, ordered by start and the minimum of the ``code`` column."""
    mean_sql = ", ".join(
        f"avg(profile[{dim}])" for dim in range(len(centroid_sets[0][0]))
    )
    clusters = (
        _assign_clusters(profiles, centroid_sets)
        .groupBy("start", "centre")
        .agg(
            F.min(code).alias("least_code"),
            F.sum("squared_distance").alias("cost"),
            expr(f"array({mean_sql})").alias("mean"),
        )
    )
    return sorted(clusters.collect(), key=attrgetter("start", "least_code"))


def _assign_clusters(profiles: DataFrame, centroid_sets: list[Centroids]) -> DataFrame:
    """Return one row per branch and ``start``, with the nearest ``centre`` and the ``squared_distance`` to it."""
    centroids = create_small_dataframe(
        profiles.sparkSession,
        enumerate(centroid_sets),
        "start int, centres array<array<double>>",
    )
    joined = _replicate_per_start(profiles, len(centroid_sets)).join(
        broadcast_if_small(centroids), "start"
    )
    nearest = _nearest_centroid(len(centroid_sets[0]), len(centroid_sets[0][0]))
    return joined.withColumn("nearest", nearest).select(
        *profiles.columns, "start", "nearest.*"
    )


def _replicate_per_start(profiles: DataFrame, num_starts: int) -> DataFrame:
    return profiles.selectExpr("*", f"explode(sequence(0, {num_starts - 1})) as start")


@reusable
def _nearest_centroid(segments: int, width: int) -> Column:
    candidates = (
        expr(
            f"struct({_squared_distance_sql(f'centres[{idx}]', width)} as squared_distance, {idx} as centre)"
        )
        for idx in range(segments)
    )
    return array_min(array(*candidates))


def _squared_distance_sql(point: str, width: int) -> str:
    """Build the squared distance SQL, unrolled per dimension because ``zip_with`` does not support codegen."""
    return " + ".join(
        f"pow(profile[{dim}] - {point}[{dim}], 2)" for dim in range(width)
    )
