"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain converges in a
logarithmic number of iterations, and no step collects a whole component in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from marketscreen.operators.joins import salted_join
from marketscreen.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the root (minimum node) of its component, returned as ``parent``.

    Every row in ``edges`` must satisfy node > parent. Roots have no output row of their own.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"], "left", spread_by="node")
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = salted_join(edges, _min_parents(edges), ["node"], spread_by="parent")
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("edges")
    )
    return degrees.filter((col("has_parent") == 1) & (col("edges") > 1)).isEmpty()
