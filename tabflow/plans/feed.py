"""Jobs over the delivered feed (``feed_files``, ``feed_lines``): parsing, quarantine,
file checks, header schema, re-delivered files, hourly arrivals and drift against the
record history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow import students as S
from tabflow.operators import clean, feed
from tabflow.plans.sqltext import q, sql_encode, sql_int
from tabflow.session import job_dir
from tabflow.sources.feed_inbox import read_inbox
from tabflow.sources.tables import feed_files, feed_lines, student_records


def classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored feed line, classified."""
    return feed.classify_lines(feed_lines(spark, tables_dir))


def parse_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of every delivered file as rows of 33 text fields."""
    return feed.data_rows(classified_lines(spark, tables_dir))


def _classified_sql() -> str:
    # Fields are rebuilt from ';'-separated parts: a part boundary separates fields when
    # the quotes seen so far are even; parts of one field are joined back with ';'.
    names = ", ".join(f"'{n}'" for n in S.RECORD_FIELDS)
    return f"""
l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text, suffix(line, chr(13)) AS crlf
      FROM feed_lines),
sp AS (SELECT file_name, line_no, string_split(text, ';') AS parts FROM l),
p AS (SELECT file_name, line_no, parts, unnest(range(1, len(parts) + 1)) AS idx FROM sp),
c AS (SELECT file_name, line_no, idx, parts[idx] AS part,
             sum(length(parts[idx]) - length(replace(parts[idx], '"', ''))) OVER
               (PARTITION BY file_name, line_no ORDER BY idx ROWS UNBOUNDED PRECEDING) AS cq FROM p),
f AS (SELECT *, coalesce(sum(CASE WHEN cq % 2 = 0 THEN 1 ELSE 0 END) OVER
               (PARTITION BY file_name, line_no ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fid
      FROM c),
g AS (SELECT file_name, line_no, fid, string_agg(part, ';' ORDER BY idx) AS raw FROM f GROUP BY file_name, line_no, fid),
u AS (SELECT file_name, line_no, fid,
             nullif(CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND suffix(raw, '"')
                         THEN substr(raw, 2, length(raw) - 2) ELSE raw END, '') AS val,
             nullif(CASE WHEN fid = 0 THEN regexp_replace(raw, '^﻿', '') ELSE raw END, '') AS raw_nobom
      FROM g),
h AS (SELECT file_name, line_no, count(*) AS n_fields, list(val ORDER BY fid) AS fields,
             list(nullif(CASE WHEN length(raw_nobom) >= 2 AND starts_with(raw_nobom, '"') AND suffix(raw_nobom, '"')
                              THEN substr(raw_nobom, 2, length(raw_nobom) - 2) ELSE raw_nobom END, '') ORDER BY fid)
               = [{names}] AS is_header
      FROM u GROUP BY file_name, line_no),
cl AS (SELECT l.file_name, l.line_no, l.text, l.crlf, h.n_fields, h.fields,
              CASE WHEN l.text = '' THEN 'blank' WHEN coalesce(h.is_header, false) THEN 'header'
                   WHEN h.n_fields = {len(S.RECORD_FIELDS)} THEN 'data' ELSE 'bad' END AS kind
       FROM l JOIN h USING (file_name, line_no))"""


CLASSIFIED_LINES_CTE = _classified_sql()
_DATA_COLUMNS = ", ".join(f"fields[{i + 1}] AS {q(n)}" for i, n in enumerate(S.RECORD_FIELDS))
PARSED_ROWS_CTE = f"{CLASSIFIED_LINES_CTE}, parsed AS (SELECT file_name, line_no, {_DATA_COLUMNS} FROM cl WHERE kind = 'data')"

PARSE_FEED_LINES_SQL = f"WITH {PARSED_ROWS_CTE} SELECT * FROM parsed"


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that are not blank, not a header and do not give 33 fields."""
    return feed.quarantined(classified_lines(spark, tables_dir))


FEED_QUARANTINE_SQL = (
    f"WITH {CLASSIFIED_LINES_CTE} SELECT file_name, line_no, CAST(n_fields AS INTEGER) AS n_fields, text AS line "
    f"FROM cl WHERE kind = 'bad'"
)


def feed_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: header, line ends, data/blank/bad lines, declared count, lateness."""
    return feed.file_checks(feed_files(spark, tables_dir), classified_lines(spark, tables_dir))


FEED_FILE_VALIDATION_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
pf AS (SELECT file_name, bool_or(line_no = 1 AND kind = 'header') AS has_header, bool_or(crlf) AS crlf,
              count(*) FILTER (WHERE kind = 'data') AS data_rows, count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
              count(*) FILTER (WHERE kind = 'bad') AS bad_lines FROM cl GROUP BY file_name)
SELECT f.file_name, coalesce(has_header, false) AS has_header, coalesce(crlf, false) AS crlf,
       CAST(coalesce(data_rows, 0) AS BIGINT) AS data_rows, CAST(coalesce(blank_lines, 0) AS BIGINT) AS blank_lines,
       CAST(coalesce(bad_lines, 0) AS BIGINT) AS bad_lines, f.declared_rows,
       f.declared_rows = coalesce(data_rows, 0) AS count_matches,
       f.arrived_at > f.sent_at + INTERVAL 24 HOURS AS late
FROM feed_files f LEFT JOIN pf USING (file_name)
"""


def feed_schema_from_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column schema (names, all text) from the header of the earliest-arriving headed file."""
    return feed.schema_from_header(feed_files(spark, tables_dir), classified_lines(spark, tables_dir))


FEED_SCHEMA_FROM_HEADER_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
s AS (SELECT cl.fields FROM cl JOIN feed_files USING (file_name) WHERE cl.line_no = 1 AND cl.kind = 'header'
      ORDER BY arrived_at, file_name LIMIT 1)
SELECT CAST(i AS INTEGER) AS position, regexp_replace(fields[i], '^﻿', '') AS column_name, 'string' AS data_type
FROM s, range(1, len(s.fields) + 1) AS t(i)
"""


def duplicate_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose lines equal those of an earlier-arriving file, with the earliest one."""
    return feed.duplicate_files(feed_files(spark, tables_dir), feed_lines(spark, tables_dir))


DUPLICATE_FEED_FILES_SQL = """
WITH sig AS (SELECT f.file_name, f.arrived_at, count(l.line_no) AS n,
                    string_agg(CAST(l.line_no AS VARCHAR) || chr(1) || l.line, chr(2) ORDER BY l.line_no) AS body
             FROM feed_files f LEFT JOIN feed_lines l USING (file_name) GROUP BY f.file_name, f.arrived_at),
r AS (SELECT *, first_value(file_name) OVER (PARTITION BY n, coalesce(body, '') ORDER BY arrived_at, file_name) AS first_file
      FROM sig)
SELECT file_name, first_file FROM r WHERE file_name <> first_file
"""


def feed_arrivals_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, data rows and late files per clock hour (UTC) of arrival."""
    counts = parse_feed_lines(spark, tables_dir).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    return feed.arrivals_hourly(feed_files(spark, tables_dir), counts)


FEED_ARRIVALS_HOURLY_SQL = f"""
WITH {PARSED_ROWS_CTE}, pc AS (SELECT file_name, count(*) AS data_rows FROM parsed GROUP BY file_name)
SELECT date_trunc('hour', f.arrived_at) AS window_start, CAST(count(*) AS BIGINT) AS files,
       CAST(coalesce(sum(pc.data_rows), 0) AS BIGINT) AS data_rows,
       CAST(count(*) FILTER (WHERE f.arrived_at > f.sent_at + INTERVAL 24 HOURS) AS BIGINT) AS late_files
FROM feed_files f LEFT JOIN pc USING (file_name) GROUP BY 1
"""


def feed_vs_history_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value mix of each categorical field in the record history against the delivered feed."""
    from tabflow.operators.profile import long_values
    from pyspark.sql import Window

    fields = S.CATEGORICAL_FIELDS

    def shares(df: DataFrame, name: str) -> DataFrame:
        coded = clean.encode_categoricals(df.select(*fields))
        counts = long_values(coded, fields, "code").groupBy("field", "code").agg(F.count(F.lit(1)).alias("_n"))
        total = F.sum("_n").over(Window.partitionBy("field"))
        return counts.select("field", "code", (F.col("_n") / total).alias(name))

    hist = shares(student_records(spark, tables_dir), "history_share")
    fed = shares(parse_feed_lines(spark, tables_dir), "feed_share")
    both = hist.join(fed, (hist["field"] == fed["field"]) & hist["code"].eqNullSafe(fed["code"]), "full")
    out = both.select(
        F.coalesce(hist["field"], fed["field"]).alias("field"),
        F.coalesce(hist["code"], fed["code"]).alias("code"),
        F.coalesce("history_share", F.lit(0.0)).alias("history_share"),
        F.coalesce("feed_share", F.lit(0.0)).alias("feed_share"),
    )
    return out.withColumn("diff", F.col("feed_share") - F.col("history_share"))


def _drift_sql() -> str:
    def long(src: str) -> str:
        return " UNION ALL ".join(f"SELECT '{f}' AS field, {sql_encode(f)} AS code FROM {src}" for f in S.CATEGORICAL_FIELDS)

    return f"""
WITH {PARSED_ROWS_CTE},
hs AS (SELECT field, code, count(*) / sum(count(*)) OVER (PARTITION BY field) AS history_share
      FROM ({long('student_records')}) GROUP BY field, code),
fs AS (SELECT field, code, count(*) / sum(count(*)) OVER (PARTITION BY field) AS feed_share
      FROM ({long('parsed')}) GROUP BY field, code)
SELECT coalesce(hs.field, fs.field) AS field, coalesce(hs.code, fs.code) AS code,
       coalesce(history_share, 0.0) AS history_share, coalesce(feed_share, 0.0) AS feed_share,
       coalesce(feed_share, 0.0) - coalesce(history_share, 0.0) AS diff
FROM hs FULL JOIN fs ON hs.field = fs.field AND hs.code IS NOT DISTINCT FROM fs.code
"""


FEED_VS_HISTORY_DRIFT_SQL = _drift_sql()


def late_files_by_district(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Per sending district: delivered files, files arriving more than a day after they
    were sent, their share, and the longest delay in hours, to find senders whose
    deliveries lag."""
    files = feed_files(spark, tables_dir)
    delay_hours = (F.unix_micros("arrived_at") - F.unix_micros("sent_at")) / F.lit(3_600_000_000)
    return files.groupBy("district").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(feed.is_late("sent_at", "arrived_at", hours)).alias("late_files"),
        F.max(delay_hours).alias("max_delay_hours"),
    ).withColumn("late_share", F.col("late_files") / F.col("files")).select(
        "district", "files", "late_files", "late_share", "max_delay_hours")


LATE_FILES_BY_DISTRICT_SQL = """
SELECT district, CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE arrived_at > sent_at + INTERVAL 24 HOURS) AS BIGINT) AS late_files,
       count(*) FILTER (WHERE arrived_at > sent_at + INTERVAL 24 HOURS) / count(*) AS late_share,
       max(epoch_us(arrived_at) - epoch_us(sent_at)) / 3600000000.0 AS max_delay_hours
FROM feed_files GROUP BY district
"""


def feed_vs_history_numeric_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and outlier shares of each numeric field in the record history against the
    delivered feed (both typed by the same rules), to catch a sender whose marks or
    absences shift. Each side is one value histogram, so the work is two scans and two
    small aggregations."""
    from tabflow.operators import profile

    fields = S.NUMERIC_FIELDS

    def side(df: DataFrame, prefix: str) -> DataFrame:
        typed = clean.cast_ints(df.select(*fields), fields)
        box = profile.box_plot_statistics(profile.value_histogram(typed, fields), fields)
        return box.select(
            "field",
            F.col("n").alias(f"{prefix}_n"),
            *[F.col(c).alias(f"{prefix}_{c}") for c in ("q1", "median", "q3")],
            F.try_divide(F.col("outliers").cast("double"), F.col("n")).alias(f"{prefix}_outlier_share"),
        )

    hist = side(student_records(spark, tables_dir), "history")
    fed = side(parse_feed_lines(spark, tables_dir), "feed")
    return hist.join(fed, "field").withColumn("median_diff", F.col("feed_median") - F.col("history_median"))


def _numeric_drift_sql() -> str:
    from tabflow.plans.profiling import _box_sql
    from tabflow.plans.sqltext import ALL_META, typed_fields

    typed_feed = ", ".join(f"{sql_int(f)} AS {q(f)}" for f in S.NUMERIC_FIELDS)
    hist = _box_sql(f"typed AS (SELECT {ALL_META}, {typed_fields()} FROM student_records)")
    fed = _box_sql(f"{PARSED_ROWS_CTE}, typed AS (SELECT {typed_feed} FROM parsed)")

    def cols(prefix: str) -> str:
        return (f"field, n AS {prefix}_n, q1 AS {prefix}_q1, median AS {prefix}_median, q3 AS {prefix}_q3, "
                f"CASE WHEN n = 0 THEN NULL ELSE CAST(outliers AS DOUBLE) / n END AS {prefix}_outlier_share")

    return (f"SELECT h.*, f.feed_n, f.feed_q1, f.feed_median, f.feed_q3, f.feed_outlier_share, "
            f"f.feed_median - h.history_median AS median_diff "
            f"FROM (SELECT {cols('history')} FROM ({hist})) h JOIN (SELECT {cols('feed')} FROM ({fed})) f USING (field)")


FEED_VS_HISTORY_NUMERIC_DRIFT_SQL = _numeric_drift_sql()


def load_inbox(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """All feed files below ``inbox`` as one typed table, each delivery counted once.

    Files whose lines equal those of an earlier one are left out and listed in ``left_out``;
    lines that do not split into the fields go to ``quarantine``. Both lie beside ``table``, and a
    repeated load replaces all three.
    """
    out, files = job_dir(spark, "load_inbox", tables_dir), feed_files(spark, tables_dir)
    lines = read_inbox(spark, inbox)
    feed.duplicate_files(files, lines).write.mode("overwrite").parquet(f"{out}/left_out")
    copies = spark.read.parquet(f"{out}/left_out").select("file_name")
    classified = feed.classify_lines(lines.join(copies, "file_name", "left_anti"))
    feed.quarantined(classified).write.mode("overwrite").parquet(f"{out}/quarantine")
    facts = files.select("file_name", "district", "school_year", "arrived_at")
    rows = clean.typed(feed.data_rows(classified, keep=["file_name"])).join(facts, "file_name", "left")
    rows.select(*facts.columns, *S.RECORD_FIELDS).write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")
