"""Feed-file operators: line classification, parsing, quarantine and file checks.

A feed file is delimited text: 33 fields separated by ``;``, text fields in double
quotes (which may hold ``;``), some files with a header line, some with Windows line
ends, and a few blank or truncated lines. Input is a table of lines
(``file_name, line_no, line``); every operator is a projection or an aggregation on
the file name, so each file's work is spread like any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow import students as S
from tabflow.functions import is_header, split_fields, strip_cr, unquote_fields
from tabflow.functions.feedline import line_fields, strip_bom

DATA, HEADER, BLANK, BAD = "data", "header", "blank", "bad"


def classify_lines(lines: DataFrame, names: Sequence[str] = S.RECORD_FIELDS) -> DataFrame:
    """Add ``text`` (trailing CR removed), ``crlf``, ``fields`` (unquoted), ``n_fields`` and ``kind``.

    kind is 'blank' (empty after the CR is removed), 'header' (fields equal the names,
    after a leading byte-order mark is removed), 'data' (exactly as many fields as names)
    or 'bad'.
    """
    text = strip_cr(F.col("line"))
    out = lines.withColumns({"text": text, "crlf": F.col("line").endswith("\r")})
    # The fields are computed once, as the output of a one-row generator: later filters on
    # the line kind or on values cannot be pushed below it, so the parsing is never inlined
    # into them (and repeated for each field they name) by predicate pushdown.
    out = out.select("*", F.inline(F.array(F.struct(line_fields(F.col("text")).alias("fields")))))
    out = out.withColumn("n_fields", F.size("fields"))
    # Cheap guard first: few lines are split again to be compared with the names.
    guard = (F.col("n_fields") == len(names)) & F.get("fields", F.lit(0)).contains(names[0])
    head = F.coalesce(F.when(guard, is_header(split_fields(F.col("text")), names)), F.lit(False))
    kind = (
        F.when(F.col("text") == "", F.lit(BLANK))
        .when(head, F.lit(HEADER))
        .when(F.col("n_fields") == len(names), F.lit(DATA))
        .otherwise(F.lit(BAD))
    )
    return out.withColumn("kind", kind)


def data_rows(classified: DataFrame, names: Sequence[str] = S.RECORD_FIELDS,
              keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Data lines as rows of text fields under their names (empty fields are null).

    ``get`` is used instead of indexing: the optimizer may evaluate these projections
    under a pushed-down filter before the line-kind test, and ``get`` gives null rather
    than an error on a short line.
    """
    return classified.where(F.col("kind") == DATA).select(
        *keep, *[F.get(F.col("fields"), i).alias(n) for i, n in enumerate(names)]
    )


def parse_lines(lines: DataFrame, names: Sequence[str] = S.RECORD_FIELDS) -> DataFrame:
    """Feed lines to rows of 33 text fields; header, blank and malformed lines removed."""
    return data_rows(classify_lines(lines, names), names)


def quarantined(classified: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Lines that are neither blank nor a header and do not give the expected field count."""
    return classified.where(F.col("kind") == BAD).select(
        *keep, F.col("n_fields").cast("int").alias("n_fields"), F.col("text").alias("line")
    )


def file_checks(files: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per delivered file: header, line ends, data/blank/bad counts, declared count, lateness."""
    per_file = classified.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("kind") == HEADER)).alias("has_header"),
        F.max("crlf").alias("crlf"),
        F.count_if(F.col("kind") == DATA).alias("data_rows"),
        F.count_if(F.col("kind") == BLANK).alias("blank_lines"),
        F.count_if(F.col("kind") == BAD).alias("bad_lines"),
    )
    out = files.select("file_name", "declared_rows", "sent_at", "arrived_at").join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        F.coalesce("has_header", F.lit(False)).alias("has_header"),
        F.coalesce("crlf", F.lit(False)).alias("crlf"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("blank_lines", F.lit(0)).cast("bigint").alias("blank_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        "declared_rows",
        (F.col("declared_rows") == F.coalesce("data_rows", F.lit(0))).alias("count_matches"),
        is_late("sent_at", "arrived_at").alias("late"),
    )


def is_late(sent: str, arrived: str, hours: int = 24):
    """Arrived more than ``hours`` after it was sent."""
    return F.col(arrived) > F.col(sent) + F.expr(f"INTERVAL {hours} HOURS")


def schema_from_header(files: DataFrame, classified: DataFrame) -> DataFrame:
    """Column names from the header of the earliest-arriving file whose line 1 is a header.

    The sample file is chosen by a global ``min`` over (arrived_at, file_name), merged
    map-side; its header fields are exploded with their positions. No type is inferred.
    """
    heads = classified.where((F.col("line_no") == 1) & (F.col("kind") == HEADER)).select(
        "file_name", unquote_fields(split_fields(strip_bom(F.col("text")))).alias("names")
    )
    heads = heads.join(files.select("file_name", "arrived_at"), "file_name")
    first = heads.agg(F.min(F.struct("arrived_at", "file_name", "names")).alias("_s"))
    return first.select(F.posexplode("_s.names")).select(
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col").alias("column_name"),
        F.lit("string").alias("data_type"),
    )


def duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files whose lines equal those of an earlier-arriving file, with the earliest such file.

    Each file gets a fingerprint: its line count and three independent order-free
    digests (xor of per-line hashes of (line_no, line); line numbers are unique in a file,
    so nothing cancels). The fingerprint table has one row per file; it is computed once
    and checkpointed. Files are grouped by fingerprint and each is matched to the
    earliest file of its group. Candidates are then verified line by line against that
    first file only (one join on (file, line_no), never all pairs of a group), so a hash
    collision cannot report a false copy. The lines are read three times: for the
    fingerprints, and for the candidates and their first files.
    """
    from tabflow.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(files.sparkSession)
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64("line", "line_no")).alias("_h2"),
        F.bit_xor(F.hash("line_no", "line")).alias("_h3"),
    )
    key = ["_lines", "_h1", "_h2", "_h3"]
    fp = (files.select("file_name", "arrived_at").join(prints, "file_name", "left")
          .fillna(0, key).checkpoint(eager=True))
    firsts = fp.groupBy(*key).agg(F.min(F.struct("arrived_at", "file_name")).alias("_first"))
    cand = fp.join(firsts, key).where(
        F.struct("arrived_at", "file_name") > F.col("_first")
    ).select("file_name", F.col("_first.file_name").alias("first_file"))
    # Verify: every line of the candidate equals the first file's line at that number.
    a = lines.join(cand, "file_name").select("file_name", "first_file", "line_no", F.col("line").alias("_a"))
    b = lines.join(cand.select(F.col("first_file").alias("file_name")).distinct(), "file_name", "left_semi").select(
        F.col("file_name").alias("first_file"), "line_no", F.col("line").alias("_b"))
    mismatched = (
        a.join(b, ["first_file", "line_no"], "left")
        .where(~F.col("_a").eqNullSafe(F.col("_b")))
        .select("file_name")
        .distinct()
    )
    return cand.join(mismatched, "file_name", "left_anti")


def arrivals_hourly(files: DataFrame, data_counts: DataFrame, hours: int = 24) -> DataFrame:
    """Files, data rows and late files per clock hour of arrival (UTC-aligned windows)."""
    per_file = files.join(data_counts, "file_name", "left")
    return (
        per_file.groupBy(F.window("arrived_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
            F.count_if(is_late("sent_at", "arrived_at", hours)).alias("late_files"),
        )
        .select(F.col("w.start").alias("window_start"), "files", "data_rows", "late_files")
    )
