"""Stream jobs over an inbox of delivered feed files, each run until all files are processed.

Every job is a function of (spark, tables_dir, inbox): it reads the files below ``inbox``
in a stream, writes below the shared folder, and returns what was written. ``tables_dir``
holds the file register ``feed_files`` and the record history that scoring models learn from.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVCModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow import students as S
from tabflow.plans.learning import saved_scoring_model, train_scoring_model
from tabflow.session import run_dir
from tabflow.sources.delimited import read_delimited_stream
from tabflow.sources.feed_inbox import read_inbox_stream
from tabflow.sources.tables import feed_files
from tabflow.streaming import feed as stream

#: A micro-batch has fixed costs, so it takes files by their size, however many they are.
BYTES_PER_TRIGGER = 256 << 20
METRICS = ("accuracy", "precision_0", "recall_0", "f1", "auc_hard")


def _lines(spark: SparkSession, inbox: str) -> DataFrame:
    return read_inbox_stream(spark, inbox, max_bytes_per_trigger=BYTES_PER_TRIGGER)


def ingest_feed(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """Parsed rows of all delivered files, with each file's time of arrival."""
    out = run_dir(spark, "ingest_feed")
    stream.ingest(_lines(spark, inbox), lambda: feed_files(spark, tables_dir), out, f"{out}/checkpoint")
    return stream.parsed_rows(spark, out, feed_files(spark, tables_dir))


def feed_projection(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """School and sex codes of every delivered row, on a timed trigger."""
    out = run_dir(spark, "feed_projection")
    stream.to_table(stream.projection(_lines(spark, inbox)), f"{out}/table", f"{out}/checkpoint", trigger={"processingTime": "1 second"})
    return spark.read.parquet(f"{out}/table")


def feed_features(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """Cleaned feature vectors of every usable delivered row."""
    out = run_dir(spark, "feed_features")
    stream.to_table(stream.clean_features(_lines(spark, inbox)), f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def _scored(spark: SparkSession, tables_dir: str, inbox: str, retrain: bool = False) -> str:
    paths = train_scoring_model(spark, tables_dir) if retrain else saved_scoring_model(spark, tables_dir)
    out = run_dir(spark, "feed_scores")
    stream.score(_lines(spark, inbox), LinearSVCModel.load(paths["svm"]), out, f"{out}/checkpoint")
    return out


def train_and_score_feed(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """Train and save the scoring model, then score the delivered rows with its saved copy."""
    out = _scored(spark, tables_dir, inbox, retrain=True)
    return stream.read_batches(spark, f"{out}/predictions", stream.PREDICTION_SCHEMA)


def _file_metrics(spark: SparkSession, out: str) -> DataFrame:
    return stream.per_file_metrics(stream.read_batches(spark, f"{out}/counts", stream.COUNT_SCHEMA))


def feed_evaluation(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """Confusion counts and metrics of the scored rows per delivered file."""
    return _file_metrics(spark, _scored(spark, tables_dir, inbox)).select("file_name", "tp", "fp", "tn", "fn", *METRICS)


def feed_running_metrics(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """The same over each file and all that arrived before it."""
    return stream.running_metrics(_file_metrics(spark, _scored(spark, tables_dir, inbox)), feed_files(spark, tables_dir))


def score_unmarked_feed(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """Predictions for delivered rows that have no final mark yet."""
    scored = stream.read_batches(spark, f"{_scored(spark, tables_dir, inbox)}/predictions", stream.PREDICTION_SCHEMA)
    return scored.where(F.col("G3").isNull()).select("file_name", "line_no", "prediction")


def feed_grade_rule(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """How well 'passes if the second mark passes' does per delivered file."""
    out = run_dir(spark, "feed_grade_rule")
    stream.grade_rule_counts(_lines(spark, inbox), out, f"{out}/checkpoint")
    return _file_metrics(spark, out).select("file_name", "tp", "fp", "tn", "fn", *METRICS)


def _counted(spark: SparkSession, inbox: str) -> DataFrame:
    out = run_dir(spark, "feed_counts")
    stream.file_counts(_lines(spark, inbox), out, f"{out}/checkpoint")
    return stream.read_batches(spark, f"{out}/counts", stream.FILE_COUNT_SCHEMA)


def feed_pass_fail(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """Rows, passed, failed and unmarked per sending district."""
    return stream.pass_fail_by_district(_counted(spark, inbox), feed_files(spark, tables_dir))


def feed_arrivals(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """Files, data rows and late files per hour of arrival."""
    return stream.arrivals_hourly(_counted(spark, inbox), feed_files(spark, tables_dir))


def feed_row_sink(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """Scored rows handed one by one to a function that makes JSON lines of them."""
    model = LinearSVCModel.load(saved_scoring_model(spark, tables_dir)["svm"])
    out = run_dir(spark, "feed_row_sink")
    scored = model.transform(stream.clean_features(_lines(spark, inbox))).select("file_name", "line_no", "G3", "prediction")
    stream.each_row(scored, stream.json_line, f"{out}/rows", f"{out}/checkpoint")
    return spark.read.schema("file_name string, line_no int, G3 int, prediction double").json(f"{out}/rows/*")


def feed_console(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """Print the first projected rows of each micro-batch; returns the number of all its rows."""
    out = run_dir(spark, "feed_console")
    stream.console(stream.projection(_lines(spark, inbox)), out, f"{out}/checkpoint")
    return spark.read.schema("rows long, batch_id long").parquet(f"{out}/seen")


def delimited_feed(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """Delivered files read by the delimited-text reader: rows of 33 text fields."""
    out = run_dir(spark, "delimited_feed")
    rows = read_delimited_stream(spark, inbox, S.RECORD_FIELDS, max_bytes_per_trigger=BYTES_PER_TRIGGER)
    stream.to_table(rows, f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")
