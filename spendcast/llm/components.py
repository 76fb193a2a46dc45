"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.tables import stored


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest of them and itself:
    those above the node if upward, otherwise those below and the node."""
    turned = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))  # a < b
    near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(turned) if upward else turned
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = near.join(least, "u")
    if upward:
        linked = linked.filter("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        linked = linked.select(F.col("m").alias("a"), F.col("v").alias("b")).unionAll(
            least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return linked.filter("a < b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of edges (a, b): the smallest node that
    it is linked with. Large and small stars alternate until nothing changes;
    every node is then linked to the smallest of its component alone."""
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .filter("a < b").distinct(), "components")
    digest = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while True:
        now = edges.select(digest).first()[0]
        if now == before or not now[0]:
            break
        before = now
        edges = stored(_star(_star(edges, upward=True), upward=False), "components")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
