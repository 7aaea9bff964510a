"""Versions of records: exact repeats, re-sent records and the latest version per key.

Records arrive more than once: the same export line loaded twice (an exact repeat) and
a student-year re-sent later with changed marks (a new version). These operators are
aggregations keyed on the record key, each with a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RECORD_KEY = ("student_id", "school_year")
VERSION_ORDER = ("received_at", "source_file", "line_no")


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Distinct rows over every column (nulls equal, text compared exactly).

    Nearly all rows differ, so they are dealt out first: to look for repeats before the
    shuffle would hold whole input splits in memory, or spill them, and remove next to nothing.
    """
    return df.repartition(*[F.col(f"`{c}`") for c in df.columns]).distinct()


def latest_version(
    df: DataFrame, key: Sequence[str] = RECORD_KEY, order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """One row per key: the row greatest in ``order`` (latest received, then file, then line).

    ``max`` over a struct that leads with the order columns picks the whole winning row.
    Nearly all keys are unique, so rows are dealt out by key first: one shuffle and one sort.
    """
    return _greatest(df.repartition(*key), key, order)


def _greatest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row greatest in ``order`` of each key; rows that are dealt out by key columns stay where they are."""
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_v")
    out = df.groupBy(*key).agg(best)
    return out.select(*[F.col(f"_v.{c}").alias(c) if c not in key else F.col(c) for c in df.columns])


def duplicate_lines(df: DataFrame, line_key: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Export lines loaded more than once, with the number of copies."""
    return (
        df.groupBy(*line_key)
        .agg(F.first("student_id", ignorenulls=True).alias("student_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def resent_changes(df: DataFrame, key: Sequence[str] = RECORD_KEY, value: str = "G3") -> DataFrame:
    """Keys with two or more distinct rows: version count, first and last arrival and value.

    Exact repeats are removed first by an aggregation on the line identity (copies share
    their source file and line), which also drops every column the report does not use.
    Earliest and latest version come from min and max over the version order.
    """
    line_id = list(key) + ["source_file", "line_no", "received_at", value]
    versions = df.select(*line_id).distinct()
    order = [F.col(c) for c in VERSION_ORDER]
    out = versions.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min(F.struct(*order, F.col(value).alias("v"))).alias("_first"),
        F.max(F.struct(*order, F.col(value).alias("v"))).alias("_last"),
    )
    return out.where(F.col("versions") >= 2).select(
        *key,
        "versions",
        "first_received",
        "last_received",
        F.col("_first.v").alias(f"first_{value.lower()}"),
        F.col("_last.v").alias(f"last_{value.lower()}"),
        (~F.col("_first.v").eqNullSafe(F.col("_last.v"))).alias(f"{value.lower()}_changed"),
    )


def version_history(df: DataFrame, key: Sequence[str] = RECORD_KEY, order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Every distinct row with the span in which it was its key's current version.

    ``valid_from`` replaces the first column of ``order``, the time of receipt; ``valid_to`` is
    that of the next version (null for the last) and ``is_current`` marks the last. Of rows
    received together, all but the last have an empty span. Rows are dealt out by key once, for
    the removal of repeats and the order of versions alike.
    """
    received = order[0]
    following = F.lead(F.struct(received)).over(Window.partitionBy(*key).orderBy(*order))
    known = df.repartition(*key).distinct().withColumn("_next", following)
    return known.withColumns({"valid_to": F.col(f"_next.{received}"), "is_current": F.col("_next").isNull()}).drop("_next").withColumnRenamed(received, "valid_from")


def as_of(history: DataFrame, moment: datetime | str) -> DataFrame:
    """The versions of a ``version_history`` that were current at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def month_of(ts: str):
    """Calendar month (UTC) of a timestamp column, as 'yyyy-MM', whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(F.col(ts), F.current_timezone()), "yyyy-MM")


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def applied_batches(spark, table_dir: str) -> dict[str, str]:
    """Content mark of each month merged into the table at ``table_dir`` (its marker files)."""
    fs, p = _fs(spark, f"{table_dir}/_applied")
    if not fs.exists(p):
        return {}
    newest = sorted(fs.listStatus(p), key=lambda st: (st.getModificationTime(), st.getPath().getName()))
    return dict(st.getPath().getName().split("_", 1) for st in newest)


def read_keyed(spark, table_dir: str, schema, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """The keyed table: of each key, the newest version that any month holds."""
    stored = spark.read.schema(StructType([*schema.fields, StructField("batch", StringType())])).parquet(f"{table_dir}/months").drop("batch")
    return latest_version(stored, key)


def latest_in_month(tagged: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """The newest version of each key in each ``batch``.

    Rows are dealt out once, by ranges of month and key. That brings the versions of a key
    together and leaves each month in few tasks, so that it is written to few files.
    """
    return _greatest(tagged.repartitionByRange("batch", *key), [*key, "batch"], VERSION_ORDER)


def upsert_by_month(spark, records: DataFrame, table_dir: str, ts: str = "received_at",
                    key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Merge ``records`` into a keyed table, one batch for each UTC month of ``ts``; returns the table.

    The table keeps one partition for each month, with that month's newest version of each
    key; a read takes the newest over all months. So a merge reads and writes its own month
    only, however many older rows it replaces. A month is merged again when its rows are
    not those merged before (it was still filling), told by their number and the sum of
    their hashes; otherwise it is left alone. A month is marked once it is written, so a
    stopped run goes on where it stopped, and a month written twice is the same.
    """
    tagged = records.withColumn("batch", F.coalesce(month_of(ts), F.lit("none")))
    content = F.concat_ws("_", F.count("*"), F.sum(F.xxhash64(*records.columns).cast("decimal(38,0)")))
    found = {r.batch: r.content for r in tagged.groupBy("batch").agg(content.alias("content")).collect()}
    done = applied_batches(spark, table_dir)
    due = sorted(b for b, mark in found.items() if done.get(b) != mark)
    if due or not found:
        latest_in_month(tagged.where(F.col("batch").isin(due)), key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch").parquet(f"{table_dir}/months")
        for batch in due:
            fs, p = _fs(spark, f"{table_dir}/_applied/{batch}_{found[batch]}")
            fs.create(p, True).close()
    return read_keyed(spark, table_dir, records.schema, key).select(*records.columns)
