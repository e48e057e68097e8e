"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from climatally.operators.joins import lookup
from climatally.sources.scratch import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return `node, parent` for each non-root node, where `parent` is its component's minimum.

    `edges` has the same columns, with `node > parent`. Alternates the large-star and small-star
    steps of Kiveris et al. (2014) until the graph is a star forest. Neither step increases the edge
    count or collects a node's neighbours, and even a chain converges in a logarithmic number of
    iterations.
    """
    edges = store(edges.distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(edges, store))
        edges = store(_large_star(edges, store))
    return edges


def _get_min_parents(edges: DataFrame, store: Store) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Reattach each node to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges, store).withColumnRenamed("node", "parent")
    joined = lookup(edges, grandparents, ["parent"], "left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that minimum."""
    joined = lookup(edges, _get_min_parents(edges, store), ["node"], "inner")
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(node.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "end").groupBy("end")
    node_stats = endpoints.agg(
        bool_or(col("role") == "node").alias("has_parent"), count("*").alias("n")
    )
    return node_stats.filter("has_parent and n > 1").count() == 0
