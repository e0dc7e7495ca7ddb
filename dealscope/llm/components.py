"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.tables import written


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of each node (larger ones if ``upward``, else smaller ones) to their smallest.

    ``edges`` has the larger node in ``a``.
    """
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if upward:
        both = both.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    linked = both.join(least, "node")
    if upward:
        linked = linked.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("near").alias("a"), F.col("least").alias("b")) \
            .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return linked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (two columns of one orderable type).

    component is the smallest node that can be reached. Self-links are ignored,
    nodes with no other link are left out. Each round replaces the edges by
    stars around smaller nodes and writes them, so their number never grows
    beyond nodes plus edges; a few rounds suffice even for long chains.
    """
    a, b = edges.columns
    now = written(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "components")
    state = None
    while True:
        now = written(_stars(_stars(now, True), False), "components")
        # Finished once every node has one link and no centre is itself linked.
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
