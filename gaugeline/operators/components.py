"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.shaping import explode_records, union_by_name
from gaugeline.operators.skew import salted_join
from gaugeline.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own. The number of iterations grows with the logarithm of a component's size, not
    with its diameter, and no step collects all of a node's neighbours in one task.
    """
    endpoints = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    directed_edges = directed_edges.filter(F.col("node") != F.col("root")).distinct()
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(_large_star(directed_edges)), "components"
        )
    return directed_edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one. Salting spreads high-degree nodes across tasks."""
    neighbours = union_by_name([edges.toDF("root", "lowest"), edges.select("root")])
    node_stats = neighbours.groupBy("root").agg(
        F.min("lowest").alias("lowest"), F.count("*").alias("degree")
    )
    joined = salted_join(edges, node_stats, "root", "degree", "node")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(_get_min_neighbours(edges), "node")
        .select(source_node, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        explode_records(
            [
                {"end": F.col("node"), "points": True},
                {"end": F.col("root"), "points": False},
            ]
        )
    )
    node_stats = endpoints.groupBy("end").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("links")
    )
    return node_stats.filter(F.col("points") & (F.col("links") > 1)).isEmpty()
