"""Union-find over links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest among them: the larger ones, or the rest.

    ``edges`` has a > b. The smallest neighbour is a minimum that combines before the
    shuffle, and the join splits a node with very many neighbours.
    """
    around = edges.union(edges.select("b", "a")) if large else edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = around.join(least, "a")
    tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if large else (
        tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")))
    return tied.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node, root: the smallest node that each linked node (``links``: a, b) can reach.

    Alternates the two star steps until every node hangs on its root; each round is a
    written table, so that a lost executor never sends the work back to the start.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "components")
    mark = None
    while True:
        edges = stored(_star(_star(edges, large=True), large=False), "components")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        mark = now


def with_component(rows: DataFrame, node: str, key: str, roots: DataFrame) -> DataFrame:
    """Add component_id, the smallest ``key`` in a row's component, kept, whether it is the row's own, and group_id.

    ``roots``: node, root. Rows whose node is null stand alone. Rows without a key are kept
    only where no row of their component has one. group_id is the component's root (null
    for rows that stand alone); it tells components apart even where keys repeat.
    """
    rooted = rows.join(roots.withColumnRenamed("node", "_node"), F.col(node) == F.col("_node"), "left").withColumn("group_id", F.coalesce("root", node))
    least = rooted.where(F.col("group_id").isNotNull()).groupBy(F.col("group_id").alias("_r")).agg(F.min(key).alias("_least"))
    out = rooted.join(least, F.col("group_id") == F.col("_r"), "left")
    component = F.when(F.col("group_id").isNull(), F.col(key)).otherwise(F.col("_least"))
    return out.withColumn("component_id", component).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))).drop(
        "_node", "root", "_r", "_least"
    )
