"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Rows are the leaves of one tree for each group (such as a source), and the groups' roots are
the leaves of a tree over them. Every node carries the interval of leaf ranks that it covers.
A node's parent is the one whose interval contains its own, found by a join on the bucket of
ranks that a node of that level covers; the siblings are what the parent's interval holds
besides the node's own. Each level has a sixteenth of the nodes below it, so only the leaves
are ever joined at full size, and then as digests, never as texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import stored
from tabflow.llm.ordered import in_groups

FAN = 16
PATH = "array<struct<left string, right string>>"
PARTS = "array<struct<low bigint, high bigint, digest string>>"


def leaf(*values: Column) -> Column:
    """SHA-256 of values in a row: a null as ``-``, others as byte count, colon and text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof(path: Column) -> Column:
    """The siblings' digests on a path, from the leaf's level up, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _in_files(df: DataFrame, rows: int, each: int = 10_000) -> DataFrame:
    """About ``rows`` rows in as few partitions as they need: the upper levels are small."""
    return df.coalesce(max(1, rows // each))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Nodes by level, leaves first: tree, size (its leaves), low, high, digest and parts, its children."""
    levels, width = [leaves], 1
    most, count = leaves.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    while width < most:
        run = F.floor(F.col("low") / (width * FAN))
        parts = F.sort_array(F.collect_list(F.struct("low", "high", "digest")))
        runs = levels[-1].where(F.col("size") > width).groupBy("tree", "size", run).agg(parts.alias("parts"))
        width *= FAN
        levels.append(stored(_in_files(runs.select(
            "tree", "size", F.col("parts")[0]["low"].alias("low"), F.element_at("parts", -1)["high"].alias("high"),
            F.sha2(F.array_join("parts.digest", ""), 256).alias("digest"), "parts",
        ), count // width), "manifest"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """tree, size and digest of each tree's root: the node that covers all its leaves."""
    roots = [nodes.where("low = 0 and high = size - 1").select("tree", "size", "digest") for nodes in levels]
    out = roots[0]
    for more in roots[1:]:
        out = out.union(more)
    return out


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves, each with ``path``: its siblings up to its tree's root, then the path that ``tops`` has for that."""
    above = None
    for level in reversed(range(len(levels))):
        width = FAN ** level
        # A tree's root has no parent in the tree: its path goes on where the tree itself hangs.
        roots = tops.where((F.col("size") <= width) & (F.col("size") > width // FAN)).select(
            F.col("tree").alias("_tree"), F.lit(0).cast("bigint").alias("_bucket"), F.lit(0).cast("bigint").alias("_low"),
            (F.col("size") - 1).alias("_high"), F.array().cast(PARTS).alias("_parts"), F.col("path").alias("_path"), "root")
        if above is not None:
            roots = roots.union(above.select("tree", F.floor(F.col("low") / (width * FAN)), "low", "high", "parts", "path", "root"))
        nodes = levels[level].join(roots, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("low") / (width * FAN)) == F.col("_bucket"))
                                   & (F.col("_low") <= F.col("low")) & (F.col("high") <= F.col("_high")))
        joined = lambda keep: F.array_join(F.transform(F.filter("_parts", keep), lambda p: p["digest"]), "")
        step = F.struct(joined(lambda p: p["high"] < F.col("low")).alias("left"), joined(lambda p: p["low"] > F.col("high")).alias("right"))
        path = F.when(F.size("_parts") == 0, F.col("_path")).otherwise(F.concat(F.array(step), F.col("_path")))
        above = nodes.withColumn("path", path).drop("_tree", "_bucket", "_low", "_high", "_parts", "_path")
    return above


def manifest(rows: DataFrame, group: str, order: Sequence[str], digest: str = "leaf") -> DataFrame:
    """Add subroot, root and path to rows that have a leaf digest.

    ``group`` names the tree of a row (null is a tree of its own and comes first), ``order`` its
    place there; nulls come first and rows equal in it go by digest. Repeated rows are leaves of
    their own. Without rows there is no root. ``fold`` leads from a digest along the path to the root.
    """
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    payload = F.struct(*[F.col(c) for c in rows.columns])
    named = rows.select(tree.alias("tree"), *[F.col(c).alias(f"_by_{i}") for i, c in enumerate(order)], F.col(digest).alias("digest"), payload.alias("row"))
    ranked = in_groups(stored(named, "manifest"), "tree", [*[f"_by_{i}" for i in range(len(order))], "digest"])
    node = ("size", F.col("rank").alias("low"), F.col("rank").alias("high"), "digest")
    leaves = stored(ranked.select("tree", *node, "row"), "manifest")
    levels = _levels(leaves)
    trees = leaves.where("low = 0").count()
    subroots = stored(_in_files(_tops(levels), trees), "manifest")

    # The trees' roots are leaves in turn, of a single tree.
    hanging = in_groups(subroots.select(F.lit("").alias("one"), "tree", "digest", F.col("size").alias("leaves")), "one", ["tree"])
    upper = _levels(stored(_in_files(hanging.select(F.col("one").alias("tree"), *node, F.struct("tree", "leaves").alias("row")), trees), "manifest"))
    top = _tops(upper).withColumns({"path": F.array().cast(PATH), "root": F.struct(F.col("digest").alias("root"), F.col("digest").alias("subroot"))})
    hung = _with_paths(upper, top).select("row.tree", F.col("row.leaves").alias("size"), "path", F.struct("root.root", F.col("digest").alias("subroot")).alias("root"))
    return _with_paths(levels, stored(_in_files(hung, trees), "manifest")).select("row.*", "root.subroot", "root.root", "path")
