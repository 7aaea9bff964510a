"""Sampling, balancing, splitting, ids and random factors.

Every random decision is a function of (seed, row key) through ``keyed_uniform``, so a
sample, a split or a balanced set is the same on every run, whatever the partitioning
and however often a lost task is recomputed. Nothing is collected but two class counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions import keyed_uniform
from tabflow.functions.randomness import random_multiple


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``; copies go together."""
    return df.where(keyed_uniform(seed, *key) < F.lit(fraction))


def class_sizes(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per label value 0 and 1 (a two-row aggregate brought to the driver)."""
    counts = df.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()
    sizes = {0: 0, 1: 0}
    sizes.update({int(r[label]): int(r["count"]) for r in counts})
    return sizes


def balance_classes(
    df: DataFrame,
    label: str,
    seed: int,
    key: Sequence[str],
    fraction: float | None = None,
    sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Undersample the larger of classes 0 and 1; keep the whole smaller class.

    Each row of the larger class is kept with probability min(n0, n1) / max(n0, n1), or
    ``fraction`` when given. Rows with another label or a null label are dropped. ``sizes``
    are the class sizes, if they are known already.
    """
    sizes = sizes or class_sizes(df, label)
    larger = 1 if sizes[1] >= sizes[0] else 0
    if fraction is None:
        fraction = (min(sizes.values()) / max(sizes.values())) if max(sizes.values()) else 1.0
    keep = (F.col(label) != larger) | (keyed_uniform(seed, *key) < F.lit(fraction))
    return df.where(F.col(label).isin(0, 1) & keep)


def split_column(weights: Sequence[float], seed: int, key: Sequence[str], names: Sequence[str] = ("train", "test")):
    """The split name of a row: consecutive ranges of its uniform draw, one per weight."""
    total = float(sum(weights))
    u = keyed_uniform(seed, *key)
    edge = 0.0
    expr = None
    for name, w in zip(names[:-1], weights[:-1]):
        edge += w / total
        expr = F.when(u < edge, F.lit(name)) if expr is None else expr.when(u < edge, F.lit(name))
    return expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])


def random_split(df: DataFrame, weights: Sequence[float], seed: int, key: Sequence[str]) -> list[DataFrame]:
    """Disjoint, complete, repeatable split by weights (e.g. 0.7/0.3), not stratified."""
    names = [f"part{i}" for i in range(len(weights))]
    tagged = df.withColumn("_split", split_column(weights, seed, key, names))
    return [tagged.where(F.col("_split") == n).drop("_split") for n in names]


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """A unique 64-bit id per row (not consecutive; depends on partitioning)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def with_social_factor(df: DataFrame, seed: int, key: Sequence[str], name: str = "social",
                       low: int = 1, high: int = 5) -> DataFrame:
    """A constant 1 times a seeded whole multiplier uniform on low..high."""
    return df.withColumn(name, random_multiple(F.lit(1), keyed_uniform(seed, *key), low, high))
