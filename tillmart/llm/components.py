"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tillmart.llm.lineage import Materializer
from tillmart.operators.joins import reset_partitioning


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its component.

    ``input_edges`` has two columns of node ids. The number of iterations is logarithmic in the longest path.
    A node's neighbours are never collected: each step aggregates their minimum and joins it back.
    """
    endpoints = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = materialize(edges.where(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def with_root(
    df: DataFrame, components: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add the component root of the node in ``node_col`` as ``root_col``."""
    return df.join(components.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, coalesce(root_col, node_col)
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return reset_partitioning(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return with_root(edges, _get_min_neighbours(edges), "root", "least").select(
        "node", col("least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_get_min_neighbours(edges), "node")
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select("node", lit(True).alias("hangs")).union(
        edges.select("root", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("hangs").alias("hangs"), count("*").alias("degree")
    )
    return degrees.where(col("hangs") & (col("degree") > 1)).isEmpty()
