"""Mixing sources to target weights.

A source's weight is its share of all tokens raised to an exponent and normalised: 1 keeps
the natural mix, 0 treats all sources alike. The exponent is bisected to the flattest mix
that a limit allows. Weights become documents by permuted blocks: each source's documents
fall into hash blocks, whose order changes from pass to pass; a source is read in that
order until its token budget is used up. Only the block in which a budget ends is looked at
document by document, so texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.common import stored

BLOCKS = 256


def boundary(fits: Callable[[float], bool]) -> tuple[float, float]:
    """Bisect the exponent: the greatest found, 0 to 1, that ``fits``, and the least that does not.

    What fits at an exponent fits at every smaller one. Where all or none do, both are that end.
    """
    if fits(1.0):
        return 1.0, 1.0
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if fits(middle) else (low, middle)
    return low, high


def mixing_weights(sizes: DataFrame, max_passes: float | None = None, min_entropy: float | None = None) -> DataFrame:
    """Add weight to sources that hold n tokens each; ``sizes`` may have any number of sources.

    With ``max_passes``: the flattest mix in which, when the source used least is read once,
    none is read more often than that. With ``min_entropy`` (a fraction of the greatest
    possible): the mix nearest to the natural one that reaches it. Sources without tokens
    weigh nothing.
    """
    held = sizes.where("n > 0")
    least, most, sources = held.agg(F.min("n"), F.max("n"), F.count("*")).first()
    if not sources:
        return sizes.withColumn("weight", F.lit(0.0))
    share = F.col("n") / F.lit(float(most))

    def entropy(exponent: float) -> float:
        raised = F.pow(share, F.lit(exponent))
        total, logs = held.agg(F.sum(raised), F.sum(raised * exponent * F.log(share))).first()
        return math.log(total) - logs / total

    if min_entropy is not None:
        exponent, _ = boundary(lambda e: entropy(e) >= min_entropy * math.log(max(2, sources)))
    else:
        _, exponent = boundary(lambda e: (most / least) ** (1 - e) > (max_passes or 1))
    raised = F.pow(share, F.lit(exponent))
    total = held.agg(F.sum(raised)).first()[0]
    return sizes.withColumn("weight", F.when(F.col("n") > 0, raised / total).otherwise(0.0))


def mix_sources(df: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", max_passes: float = 1.5,
                min_entropy: float | None = None, budget: int | None = None, seed: int = 11) -> DataFrame:
    """Documents repeated, or left out, so that sources have their mixing weights in words.

    ``budget``: words of the result; by default as many as keep every document at least
    once. Adds mix_pass (from 0) and mix_order, by which the passes' blocks and documents are
    to be read. Rows without a source are a source of their own. Documents without words
    appear once. Equal rows share their place, so they come and go together.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(source))
    block = F.pmod(place, F.lit(BLOCKS)).cast("int")
    small = df.select(F.col(source).alias("s"), block.alias("block"), place.alias("place"), words.alias("words"))
    blocks = stored(small.groupBy("s", "block").agg(F.sum("words").alias("words")), "mixing_blocks")
    weights = stored(mixing_weights(stored(blocks.groupBy("s").agg(F.sum("words").alias("n")), "source_sizes"), max_passes, min_entropy), "mixing_weights")
    total = budget if budget is not None else weights.where("weight > 0").agg(F.max(F.col("n") / F.col("weight"))).first()[0] or 0
    passes = weights.select(F.col("s").alias("ws"), "n", F.when(F.col("n") > 0, F.col("weight") * F.lit(float(total)) / F.col("n")).otherwise(1.0).alias("passes"))
    # Full passes take every document; the rest of a budget ends inside one block of the last pass.
    full = F.floor(F.col("passes") + 1e-9)
    in_turn = Window.partitionBy("s").orderBy(_turn(full, F.col("block"), seed), "block").rowsBetween(Window.unboundedPreceding, -1)
    ends = stored(blocks.join(passes, F.col("s").eqNullSafe(F.col("ws"))).select(
        "s", "block", "words", full.alias("full"), F.round((F.col("passes") - full) * F.col("n")).alias("left"), F.coalesce(F.sum("words").over(in_turn), F.lit(0)).alias("before")
    ).withColumn("room", F.col("left") - F.col("before")), "budget_ends")
    last = ends.where((F.col("room") > 0) & (F.col("room") < F.col("words"))).select(F.col("s").alias("ls"), F.col("block").alias("lb"), "room")
    inside = Window.partitionBy("s", "block").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    cut = small.join(last, F.col("s").eqNullSafe(F.col("ls")) & (F.col("block") == F.col("lb"))).withColumn(
        "sum", F.sum("words").over(inside)).where("sum <= room").groupBy("s", "block").agg(F.max("place").alias("cut"))
    # A row for each block: Spark broadcasts them while they are few, and else a large source meets them in many tasks.
    plan = stored(ends.join(cut.withColumnsRenamed({"s": "cs", "block": "cb"}), F.col("s").eqNullSafe(F.col("cs")) & (F.col("block") == F.col("cb")), "left").select(
        F.col("s").alias("_s"), F.col("block").alias("_block"), F.col("full").cast("int").alias("_full"),
        F.when(F.col("room") >= F.col("words"), F.lit(2**63 - 1)).when(F.col("room") > 0, F.col("cut")).alias("_cut"),
    ), "mixing_plan")
    extra = F.coalesce((place <= F.col("_cut")).cast("int"), F.lit(0))
    times = F.when(words == 0, 1).otherwise(F.col("_full") + extra)
    out = df.join(plan, F.col(source).eqNullSafe(F.col("_s")) & (block == F.col("_block"))).withColumn("_times", times).where("_times > 0")
    out = out.withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
    order = F.struct(_turn(F.col("mix_pass"), block, seed).alias("block"), F.xxhash64("mix_pass", place).alias("document"))
    return out.withColumn("mix_order", order).drop("_s", "_block", "_full", "_cut", "_times")


def _turn(number: Column, block: Column, seed: int) -> Column:
    """A block's turn in a pass: every pass has a permutation of its own."""
    return F.xxhash64(F.lit(seed), number.cast("int"), block.cast("int"))
