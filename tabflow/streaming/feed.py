"""Structured Streaming jobs over the feed inbox.

Every job here shares the batch definitions (line classification, typing, labels,
keep-rules, metrics), so a stream and its batch counterpart agree row for row. Every
job has a checkpoint folder, so a stopped or failed run resumes where it stopped:

* Row outputs go through ``foreachBatch`` into one folder per ``batch_id`` written with
  overwrite, or through the file sink, whose commit log is exactly-once. A batch that is
  run again after a failure replaces its own output, so a restart never duplicates.
* Running aggregates keep their state in the checkpoint's state store.

``run`` starts a query and, for a bounded run, processes what is available and stops.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabflow import students as S
from tabflow.functions import confusion_sums, encode, pass_label, to_int
from tabflow.ml.models import assemble
from tabflow.operators import clean, evaluation, feed
from tabflow.operators.ordering import running_totals
from tabflow.session import path_exists, settings


def run(writer: DataStreamWriter, trigger: dict | None = None, bounded: bool = True) -> StreamingQuery:
    """Start ``writer``. Bounded runs use ``availableNow`` unless a trigger is given, in
    which case the query runs on that trigger until all available input is processed.

    Before each micro-batch Spark looks its files up, by default with a task for every file. A
    bounded run may find very many files at once, so a few tasks for each core share them.
    """
    if not bounded:
        return (writer.trigger(**trigger) if trigger else writer).start()
    spark = SparkSession.active()
    with settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": 4 * spark.sparkContext.defaultParallelism}):
        query = writer.trigger(**(trigger or {"availableNow": True})).start()
        if trigger:
            query.processAllAvailable()
            query.stop()
        else:
            query.awaitTermination()
    return query


def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def with_file_facts(batch: DataFrame, files: DataFrame, facts: Sequence[str] = ("arrived_at",)) -> DataFrame:
    """Attach facts of each line's file to one micro-batch, which may hold any number of files."""
    return batch.join(files.select("file_name", *facts), "file_name", "left")


def current(files: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    """The file table as it is now: pass a function that opens it, so files added later are seen."""
    return files() if callable(files) else files


def ingest(lines: DataFrame, files: DataFrame | Callable[[], DataFrame], out_dir: str, checkpoint: str,
           trigger: dict | None = None, bounded: bool = True) -> StreamingQuery:
    """Parsed rows (with the file's arrival time) to ``out_dir/parsed``, malformed lines to
    ``out_dir/quarantine``; one overwrite-by-batch folder per micro-batch."""
    classified = feed.classify_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batch = with_file_facts(cached, current(files))
            _write_batch(feed.data_rows(batch, keep=("file_name", "line_no", "arrived_at")),
                         f"{out_dir}/parsed/batch_id={batch_id}")
            _write_batch(feed.quarantined(batch), f"{out_dir}/quarantine/batch_id={batch_id}")
        finally:
            cached.unpersist()

    writer = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(writer, trigger, bounded)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Union of the per-batch folders below ``path`` (empty with ``schema`` when none yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id int").parquet(path).drop("batch_id")


PARSED_SCHEMA = "file_name string, line_no int, arrived_at timestamp, " + ", ".join(
    f"{f} string" for f in S.RECORD_FIELDS
)
QUARANTINE_SCHEMA = "file_name string, line_no int, n_fields int, line string"


def parsed_rows(spark: SparkSession, out_dir: str, files: DataFrame) -> DataFrame:
    """The rows that ``ingest`` has written to ``out_dir`` so far.

    Rows of files that were registered only after they were read get their arrival time here.
    """
    rows = read_batches(spark, f"{out_dir}/parsed", PARSED_SCHEMA)
    known = files.select(F.col("file_name").alias("_file"), F.col("arrived_at").alias("_arrived"))
    return rows.join(known, F.col("file_name") == F.col("_file"), "left").withColumn(
        "arrived_at", F.coalesce("arrived_at", "_arrived")).drop("_file", "_arrived")


def projection(lines: DataFrame, fields: Sequence[str] = ("school", "sex")) -> DataFrame:
    """Data rows with ``fields`` encoded by the codebook, kept as text codes."""
    rows = feed.data_rows(feed.classify_lines(lines))
    return rows.select("file_name", "line_no",
                       *[encode(F.col(f), S.CODEBOOK[f]).cast("string").alias(f) for f in fields])


def clean_features(lines: DataFrame, features: Sequence[str] = S.SCORING_FEATURES) -> DataFrame:
    """The batch cleaning on streamed rows: typed, labelled, keep-rules, complete features.

    Rows without a final mark stay (G3 null), so unmarked files can be scored.
    """
    rows = feed.data_rows(feed.classify_lines(lines))
    ex = clean.cleaned_examples(rows, features, require_label=False)
    return assemble(ex, features, keep=("file_name", "line_no"))


def to_table(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
             bounded: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table with the exactly-once file sink."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint)
    return run(writer, trigger, bounded)


def score(lines: DataFrame, model, out_dir: str, checkpoint: str, trigger: dict | None = None,
          bounded: bool = True) -> StreamingQuery:
    """Score cleaned feed rows with a loaded model; per micro-batch write the predictions
    and the confusion counts per file (labelled rows only), both overwrite-by-batch."""
    scored = model.transform(clean_features(lines)).select("file_name", "line_no", S.LABEL, "prediction")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(batch, f"{out_dir}/predictions/batch_id={batch_id}")
            counts = batch.where(F.col(S.LABEL).isNotNull()).groupBy("file_name").agg(
                *confusion_sums(S.LABEL, F.col("prediction").cast("int")))
            _write_batch(counts, f"{out_dir}/counts/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(writer, trigger, bounded)


PREDICTION_SCHEMA = "file_name string, line_no int, G3 int, prediction double"
COUNT_SCHEMA = "file_name string, tp bigint, fp bigint, tn bigint, fn bigint"


def grade_rule_counts(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                      bounded: bool = True) -> StreamingQuery:
    """Per micro-batch and file, confusion counts of 'passes if the second mark passes'."""
    rows = feed.data_rows(feed.classify_lines(lines))
    typed = clean.remove_outliers(clean.typed(rows))
    scored = typed.select("file_name", pass_label(F.col("G3")).alias("label"),
                          pass_label(F.col("G2")).alias("prediction"))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(F.col("label").isNotNull() & F.col("prediction").isNotNull()).groupBy(
            "file_name").agg(*confusion_sums("label", "prediction"))
        _write_batch(counts, f"{out_dir}/counts/batch_id={batch_id}")

    writer = scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(writer, trigger, bounded)


def per_file_metrics(counts: DataFrame) -> DataFrame:
    """Sum the stored per-batch counts by file and derive the five metrics."""
    sums = counts.groupBy("file_name").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")])
    return evaluation.with_metrics(sums)


def running_metrics(per_file: DataFrame, files: DataFrame) -> DataFrame:
    """Counts summed over each file and all earlier-arriving ones, with metrics of the sums."""
    ordered = per_file.join(files.select("file_name", "arrived_at"), "file_name")
    sums = running_totals(ordered.select("file_name", "arrived_at", "tp", "fp", "tn", "fn"),
                                     ["arrived_at", "file_name"], ["tp", "fp", "tn", "fn"])
    return evaluation.with_metrics(sums).select(
        "file_name", "arrived_at", "tp", "fp", "tn", "fn", "accuracy", "precision_0", "recall_0", "f1", "auc_hard")


def file_counts(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                bounded: bool = True) -> StreamingQuery:
    """Per micro-batch and file: its lines numbered 1, data rows, and passed, failed and unmarked ones.

    The counts name no district and no time: those are looked up when the counts are read,
    so a file that is registered late, or in a running stream, still counts.
    """
    data, g3 = F.col("kind") == feed.DATA, to_int(F.get("fields", S.RECORD_FIELDS.index("G3")))
    classified = feed.classify_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.groupBy("file_name").agg(
            F.count_if(F.col("line_no") == 1).alias("files"), F.count_if(data).alias("rows"),
            F.count_if(data & (g3 >= S.PASS_MARK)).alias("passed"), F.count_if(data & (g3 < S.PASS_MARK)).alias("failed"),
            F.count_if(data & g3.isNull()).alias("unmarked"),
        ), f"{out_dir}/counts/batch_id={batch_id}")

    writer = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(writer, trigger, bounded)


FILE_COUNT_SCHEMA = "file_name string, files bigint, rows bigint, passed bigint, failed bigint, unmarked bigint"


def pass_fail_by_district(counts: DataFrame, files: DataFrame) -> DataFrame:
    """Rows, passed, failed and unmarked per district, from the stream's counts so far."""
    placed = counts.join(files.select("file_name", "district"), "file_name", "left").where("rows > 0")
    return placed.groupBy("district").agg(*[F.sum(c).alias(c) for c in ("rows", "passed", "failed", "unmarked")])


def arrivals_hourly(counts: DataFrame, files: DataFrame, late_hours: int = 24) -> DataFrame:
    """Files, data rows and late files per clock hour of arrival, from the stream's counts so far.

    Files without a row in ``files`` have no arrival time yet and count once they get one.
    """
    placed = counts.join(files.select("file_name", "arrived_at", "sent_at"), "file_name").where("arrived_at is not null")
    late = F.when(feed.is_late("sent_at", "arrived_at", late_hours), F.col("files")).otherwise(0)
    return placed.groupBy(F.window("arrived_at", "1 hour").alias("w")).agg(
        F.sum("files").alias("files"), F.sum("rows").alias("data_rows"), F.sum(late).alias("late_files")
    ).select(F.col("w.start").alias("window_start"), "files", "data_rows", "late_files")


def console(df: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, bounded: bool = True,
            mode: str = "append", rows: int = 20) -> StreamingQuery:
    """Print the first ``rows`` rows of each micro-batch, for watching a stream.

    The number of all rows of each batch is counted by Spark and kept in ``out_dir/seen``.
    ``mode`` is the output mode: 'append' for row streams, 'update' or 'complete' for aggregates.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            print(f"Batch {batch_id}")
            cached.show(rows, truncate=False)
            _write_batch(cached.agg(F.count("*").alias("rows")), f"{out_dir}/seen/batch_id={batch_id}")
        finally:
            cached.unpersist()

    writer = df.writeStream.outputMode(mode).foreachBatch(show).option("checkpointLocation", checkpoint)
    return run(writer, trigger, bounded)


def json_line(row: dict) -> str:
    return json.dumps(row, default=str)


def each_row(df: DataFrame, handler: Callable[[dict], str | None], out_dir: str, checkpoint: str,
             trigger: dict | None = None, bounded: bool = True) -> StreamingQuery:
    """Hand every row, as a dict, to ``handler``, one at a time, where the row is.

    What it returns becomes a line of text in ``out_dir``, on any file system that Spark
    writes to; None leaves no line. A batch that runs again after a failure replaces its own
    lines, but calls ``handler`` again, so other effects of it should bear repeating.
    """

    def handled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [line for line in map(handler, batch.to_pylist()) if line is not None]
            yield pa.record_batch([pa.array(lines, pa.string())], names=["value"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.mapInArrow(handled, "value string").write.mode("overwrite").text(f"{out_dir}/batch_id={batch_id}")

    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(writer, trigger, bounded)
