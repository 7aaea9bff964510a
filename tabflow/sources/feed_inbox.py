"""The feed inbox: a folder where delivered feed files arrive, read as a stream or a batch.

Lines keep their file and line number, which a line-based text reader does not give. The
stream reads each file whole and splits it: a feed file is one district-year delivery, a
bounded unit of work, and many files are read in parallel. The batch reader also splits
large files between tasks. A trailing newline ends the last line and does not start a new one;
carriage returns stay on the lines, as on disk.

Files are taken in order of modification time, which the delivery process sets to the
arrival time, so many files or so many bytes at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.session import written


def trigger_limit(files: int, size: int | None) -> tuple[str, int]:
    """The file source's option that limits a micro-batch: by ``size`` if there is one, else by number of files."""
    return ("maxBytesPerTrigger", size) if size else ("maxFilesPerTrigger", files)


def _qualified(spark: SparkSession, path: str) -> str:
    """The folder as the (decoded) qualified path that its files' paths start with."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/") + "/"


def _file_name(root: str) -> Column:
    """A file's name relative to ``root``, from its path.

    File paths come percent-encoded: they are decoded first (a literal '+' is kept, which
    form decoding would turn into a space), then the root is cut off.
    """
    return F.substring(F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B"))), len(root) + 1, 1 << 20)


def file_lines(files: DataFrame, root: str) -> DataFrame:
    """(file_name, line_no, line) from (file path, whole text) rows; names relative to ``root``."""
    # Named and split before the lines are dealt out, so once for a file and not for each line.
    split = files.select(_file_name(root).alias("file_name"), F.split("value", "\n", -1).alias("parts"), F.col("value").endswith("\n").alias("ended"))
    parts = F.when(F.col("ended"), F.slice("parts", F.lit(1), F.size("parts") - 1)).otherwise(F.col("parts"))
    return split.select("file_name", F.posexplode(parts).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def read_inbox_stream(spark: SparkSession, inbox_dir: str, max_files_per_trigger: int = 32, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed lines from files arriving below ``inbox_dir`` (any depth).

    ``max_bytes_per_trigger``, if given, limits a micro-batch in place of the
    number of files: many small files then take few micro-batches.
    """
    raw = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option(*trigger_limit(max_files_per_trigger, max_bytes_per_trigger))
        .option("maxFileAge", "36500d")
        .load(inbox_dir)
        .select(F.col("_metadata.file_path").alias("_path"), "value")
    )
    return file_lines(raw, _qualified(spark, inbox_dir))


def read_inbox(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """The same lines as a batch read of every file present now, large files by several tasks.

    Lines are read and written once with their place in the part of the file that a task
    read. The number of lines in each part, one narrow row for each, then tells where the
    numbers of a part start.
    """
    lines = (
        spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).load(inbox_dir)
        .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"), F.col("value").alias("line"))
    )
    placed = written(lines.withColumn("_at", F.monotonically_increasing_id()), "inbox_lines")
    parts = placed.groupBy("_path", "_start").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offset = parts.select("_path", "_start", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return placed.join(offset, ["_path", "_start"]).select(
        _file_name(_qualified(spark, inbox_dir)).alias("file_name"), (F.col("_at") + F.col("_offset")).cast("int").alias("line_no"), "line")
