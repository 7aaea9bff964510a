"""Order-based operators that never gather a table in one task.

Rows are put into buckets by ranges of their order column, taken from the column's
quantiles. The bucket of a row depends on its value alone, so every branch of a plan and
every retried task agrees on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    """Four buckets for each shuffle partition, so that work stays even."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_range_bucket(df: DataFrame, order: Column, buckets: int | None = None, name: str = "bucket", within: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the range of ``order`` (numeric or timestamp) that a row falls into.

    Buckets ascend with the order and equal values share one; nulls get -1. The quantiles
    come from ``within`` (default ``df``), a cheap frame with the same order values, so
    that an expensive ``df`` is not computed for them.
    """
    buckets = buckets or default_buckets(df)
    values = (within if within is not None else df).select(order.cast("double").alias("v"))
    cuts = sorted(set(values.approxQuantile("v", [i / buckets for i in range(1, buckets)], 1 / (4 * buckets))))
    key = f"_{name}_key"
    keyed = df.withColumn(key, order.cast("double"))
    if not cuts:
        return keyed.withColumn(name, F.when(F.col(key).isNull(), -1).otherwise(0)).drop(key)
    split = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol=key, outputCol=f"_{name}_raw", handleInvalid="keep")
    raw = F.when(F.col(key).isNull(), -1).otherwise(F.col(f"_{name}_raw").cast("int"))
    return split.transform(keyed).withColumn(name, raw).drop(key, f"_{name}_raw")


def running_totals(df: DataFrame, order: Sequence[str], sums: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Cumulative sums of ``sums`` in ``order``, a two-pass prefix sum.

    Each bucket of the first order column sums locally; totals of earlier buckets, one row
    for each, are added as an offset. Rows keep their other columns; null order values
    come first.
    """
    ranged = with_range_bucket(df, F.col(order[0]), buckets, "_bucket")
    local = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_bucket").agg(*[F.sum(c).alias(f"_off_{c}") for c in sums]).select(
        "_bucket", *[F.coalesce(F.sum(f"_off_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sums]
    )
    summed = ranged.withColumns({f"_cum_{c}": F.sum(c).over(local) for c in sums}).join(F.broadcast(offsets), "_bucket")
    totals = {c: (F.coalesce(f"_cum_{c}", F.lit(0)) + F.col(f"_off_{c}")).cast("bigint") for c in sums}
    return summed.withColumns(totals).select(*df.columns)
