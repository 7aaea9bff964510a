"""Ranks and running values within groups of any size.

Rows are dealt out by ranges of group and order, so a group that holds a large share of all
rows lies in many tasks. Each task ranks its piece of a group; pieces, one narrow row each,
then tell every piece what comes before it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.common import stored

#: How a value running through earlier pieces meets the one running through a piece.
JOINED: dict[Callable, Callable[[Column, Column], Column]] = {F.sum: lambda a, b: a + b, F.bit_xor: lambda a, b: a.bitwiseXOR(b)}


def in_groups(
    df: DataFrame, group: str, order: Sequence[str],
    running: Mapping[str, tuple[Callable, str]] | None = None, totals: Mapping[str, tuple[Callable, str]] | None = None,
) -> DataFrame:
    """Add ``rank`` (from 0, by ``order``) and ``size`` of each row's ``group``.

    ``running`` names values combined from a group's first row up to each row, ``totals`` those
    combined over the whole group, each as (function, column): F.sum or F.bit_xor for running
    ones, also F.min and F.max for totals. Columns must hold no nulls in running values. Null is a
    group of its own; nulls come first in the order, and equal rows keep one order once written.
    """
    running, totals = running or {}, totals or {}
    ranged = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "ordered").withColumn("_piece", F.shiftright("_at", 33))
    pieces = placed.groupBy("_piece", group).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_n"),
        *[f(c).alias(f"_r_{name}") for name, (f, c) in running.items()], *[f(c).alias(f"_t_{name}") for name, (f, c) in totals.items()],
    )
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    known = pieces.select(
        F.col("_first").alias("_start"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("size"),
        *[F.coalesce(f(f"_r_{name}").over(earlier), F.lit(0)).alias(f"_r_{name}") for name, (f, _) in running.items()],
        *[f(f"_t_{name}").over(whole).alias(name) for name, (f, _) in totals.items()],
    )
    piece = Window.partitionBy("_piece", group)
    local = placed.withColumns({"_first": F.min("_at").over(piece)} | {name: f(c).over(piece.orderBy("_at")) for name, (f, c) in running.items()})
    out = local.join(known, F.col("_first") == F.col("_start")).withColumn("rank", F.col("_at") - F.col("_first") + F.col("_before"))
    out = out.withColumns({name: JOINED[f](F.col(name), F.col(f"_r_{name}")) for name, (f, _) in running.items()})
    return out.select(*df.columns, "rank", "size", *running, *totals)
