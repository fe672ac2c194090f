"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.session import LineageScope, cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` has long columns ``a`` and ``b``.  Alternates two steps until
    nothing changes: each node's larger neighbours are linked to its smallest
    neighbour, then each node's smaller neighbours are.  Long chains halve at
    every round, and each step is a grouped minimum and a join, so a node with
    millions of links never gathers them in one row.  Every round is written to
    the shared checkpoint folder and survives lost executors.
    """
    spark = links.sparkSession

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    with LineageScope(spark) as scope:
        # a > b throughout.
        edges = scope.cut(
            links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a <> b").distinct(), "links")
        before = None
        while (now := state(edges)) != before:
            before = now
            both = edges.union(edges.select("b", "a"))
            low = both.groupBy("a").agg(F.min("b").alias("low"))
            large = (both.join(low, "a").filter("b > a")
                     .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
            large = scope.cut(large, "links")
            low = large.groupBy("a").agg(F.min("b").alias("low"))
            small = (large.join(low, "a")
                     .select(F.when(F.col("b") == F.col("low"), F.col("a"))
                             .otherwise(F.col("b")).alias("a"), F.col("low").alias("b")))
            edges = scope.cut(small.filter("a <> b").distinct(), "links")
        low = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
        return cut_lineage(
            edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(low),
            "components")
