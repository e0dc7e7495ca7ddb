"""Groups of similar items that share keys, without listing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.components import components
from dealscope.llm.tables import written


def connect(keyed: DataFrame, similar: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) of the nodes that are linked to another one.

    ``keyed`` has a row (key, node) for each key of a node; two nodes are linked
    if they share a key and pass ``similar``, which keeps the rows of a table
    whose nodes ``a`` and ``b`` are similar, and all columns. First, every node
    is compared with the smallest one under each of its keys, so rows grow with
    the members of a group. Only nodes that are still apart from that smallest
    one are then compared with all others under the key.
    """
    least = F.first("node").over(Window.partitionBy("key").orderBy("node"))
    shared = written(keyed.withColumn("least", least).where("node <> least"), "matching_keys")
    stars = components(similar(shared.select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()))
    group = stars.withColumnRenamed("component", "group")
    placed = shared.join(group, "node", "left").withColumn("group", F.coalesce("group", "node")) \
        .join(group.select(F.col("node").alias("least"), F.col("group").alias("least_group")), "least", "left") \
        .where(F.col("group") != F.coalesce("least_group", "least")).select("key", F.col("node").alias("a"), "group")
    placed = written(placed, "matching_apart")
    others = shared.join(placed.select("key").distinct(), "key", "left_semi").select("key", F.col("node").alias("b")) \
        .join(group.select(F.col("node").alias("b"), F.col("group").alias("other")), "b", "left") \
        .withColumn("other", F.coalesce("other", "b"))
    late = similar(placed.join(others, "key").where(F.col("group") != F.col("other"))).select("group", "other").distinct()
    late = written(late, "matching_late")
    if late.isEmpty():
        return stars
    return components(stars.unionByName(late.toDF("node", "component")))
