"""Jobs over the record history (``student_records``): cleaning, versions and rule checks.

Each job takes the session and the folder of stored tables and returns a lazy
DataFrame. The ``*_SQL`` constants state in SQL (DuckDB dialect, tables as views) what
the job returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow import students as S
from tabflow.functions import keep_condition, pass_label, removed_condition, to_int, encode
from tabflow.operators import clean, evaluation, profile, versions
from tabflow.plans.sqltext import (
    ALL_META, CONFUSION_SQL, FIELD_LIST, KEEP_SQL, LATEST_CTE, metrics_sql, q, sql_encode, sql_int,
    sql_label, sql_typed, typed_cte, typed_fields,
)
from tabflow.sources.tables import student_records

LINE_KEY = ("source_file", "line_no")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_records(spark, tables_dir)


def typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record with its 33 fields encoded and cast to integers."""
    return clean.typed(_records(spark, tables_dir))


TYPED_RECORDS_SQL = f"SELECT {ALL_META}, {typed_fields()} FROM student_records"


def regex_codebook_replacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original substring codebook replacement, kept for comparison with the lookup."""
    df = clean.replace_codebook_words(_records(spark, tables_dir))
    return df.select(*LINE_KEY, *S.CATEGORICAL_FIELDS)


def _regex_sql() -> str:
    cols = []
    for f in S.CATEGORICAL_FIELDS:
        e = q(f)
        for word, code in S.REPLACEMENT_RULES[f]:
            e = f"regexp_replace({e}, '{word}', '{code}', 'g')"
        cols.append(f"{e} AS {q(f)}")
    return f"SELECT source_file, line_no, {', '.join(cols)} FROM student_records"


REGEX_CODEBOOK_REPLACEMENT_SQL = _regex_sql()


def categorical_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codebook codes of the 17 categorical fields, as text; unknown values null."""
    df = clean.encode_categoricals(_records(spark, tables_dir), as_text=True)
    return df.select(*LINE_KEY, *S.CATEGORICAL_FIELDS)


CATEGORICAL_ENCODING_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"CAST({sql_encode(f)} AS VARCHAR) AS {q(f)}" for f in S.CATEGORICAL_FIELDS
) + " FROM student_records"


def bulk_int_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 numeric fields as integers; text that is not an integer is null."""
    df = clean.cast_ints(_records(spark, tables_dir))
    return df.select(*LINE_KEY, *S.NUMERIC_FIELDS)


BULK_INT_CAST_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"{sql_int(f)} AS {q(f)}" for f in S.NUMERIC_FIELDS
) + " FROM student_records"


def threshold_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass/fail labels of the three period marks (1 at 12 or more)."""
    df = _records(spark, tables_dir)
    return df.select(*LINE_KEY, *[pass_label(to_int(F.col(f)), S.PASS_MARK).alias(f) for f in S.MARK_FIELDS])


THRESHOLD_LABELS_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"{sql_label(sql_int(f))} AS {q(f)}" for f in S.MARK_FIELDS
) + " FROM student_records"


def outlier_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows that satisfy the four keep-rules (a null in a rule field drops the row)."""
    df = clean.remove_outliers(clean.typed(_records(spark, tables_dir)))
    return df.select("student_id", *LINE_KEY, *S.RECORD_FIELDS)


OUTLIER_REMOVAL_SQL = (
    f"WITH {typed_cte()} SELECT student_id, source_file, line_no, {FIELD_LIST} FROM typed WHERE {KEEP_SQL}"
)


def keep_binary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, labelled rows whose first-period label is 0 or 1."""
    df = clean.keep_binary(clean.label_marks(clean.typed(_records(spark, tables_dir))), "G1")
    return df.select(*LINE_KEY, *S.RECORD_FIELDS)


KEEP_BINARY_LABELS_SQL = (
    f"WITH {typed_cte(labels=True)} SELECT source_file, line_no, {FIELD_LIST} FROM typed WHERE \"G1\" IN (0, 1)"
)


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines loaded more than once, with their number of copies."""
    return versions.duplicate_lines(_records(spark, tables_dir))


DUPLICATE_LINE_REPORT_SQL = (
    "SELECT source_file, line_no, min(student_id) AS student_id, CAST(count(*) AS BIGINT) AS copies "
    "FROM student_records GROUP BY source_file, line_no HAVING count(*) > 1"
)


def dedupe_exact_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct rows of the record history."""
    return versions.dedupe_exact(_records(spark, tables_dir))


DEDUPE_EXACT_REPEATS_SQL = "SELECT DISTINCT * FROM student_records"


def latest_record_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently received version of each student-year."""
    return versions.latest_version(_records(spark, tables_dir))


LATEST_RECORD_VERSION_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"


def resent_record_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student-years sent more than once: versions, first/last arrival and final mark."""
    return versions.resent_changes(_records(spark, tables_dir))


RESENT_RECORD_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM student_records),
r AS (
  SELECT student_id, school_year, received_at, "G3",
         row_number() OVER (PARTITION BY student_id, school_year ORDER BY received_at, source_file, line_no) AS rf,
         row_number() OVER (PARTITION BY student_id, school_year ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rl,
         count(*) OVER (PARTITION BY student_id, school_year) AS versions
  FROM d)
SELECT student_id, school_year, CAST(max(versions) AS BIGINT) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received,
       max(CASE WHEN rf = 1 THEN "G3" END) AS first_g3, max(CASE WHEN rl = 1 THEN "G3" END) AS last_g3,
       max(CASE WHEN rf = 1 THEN "G3" END) IS DISTINCT FROM max(CASE WHEN rl = 1 THEN "G3" END) AS g3_changed
FROM r WHERE versions >= 2 GROUP BY student_id, school_year
"""


def pass_rate_by_district_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rate of the final mark per district and school year, latest versions only."""
    latest = versions.latest_version(_records(spark, tables_dir).select(
        "student_id", "school_year", "district", "received_at", "source_file", "line_no", "G3"))
    g3 = to_int(F.col("G3"))
    return latest.groupBy("district", "school_year").agg(
        F.count(F.lit(1)).alias("students"),
        F.count(g3).alias("graded"),
        F.count_if(g3 >= S.PASS_MARK).alias("passed"),
    ).withColumn("pass_rate", F.try_divide(F.col("passed").cast("double"), F.col("graded")))


PASS_RATE_BY_DISTRICT_YEAR_SQL = f"""
WITH {LATEST_CTE}, t AS (SELECT district, school_year, {sql_int('G3')} AS g3 FROM latest)
SELECT district, school_year, CAST(count(*) AS BIGINT) AS students, CAST(count(g3) AS BIGINT) AS graded,
       CAST(count(*) FILTER (WHERE g3 >= 12) AS BIGINT) AS passed,
       CASE WHEN count(g3) = 0 THEN NULL ELSE count(*) FILTER (WHERE g3 >= 12) / count(g3) END AS pass_rate
FROM t GROUP BY district, school_year
"""


def outlier_share_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each district's rows that the keep-rules would remove."""
    df = clean.typed(_records(spark, tables_dir))
    return df.groupBy("district").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(removed_condition(S.KEEP_RULES)).alias("removed")
    ).withColumn("share", F.col("removed") / F.col("rows"))


OUTLIER_SHARE_BY_DISTRICT_SQL = f"""
WITH {typed_cte()}
SELECT district, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT coalesce({KEEP_SQL}, false)) AS BIGINT) AS removed,
       count(*) FILTER (WHERE NOT coalesce({KEEP_SQL}, false)) / count(*) AS share
FROM typed GROUP BY district
"""


def record_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values that fail encoding or casting, or fall outside the field's domain.

    A cheap compiled test keeps only rows with at least one invalid value (a small share);
    only those build the array of their invalid (field, raw value) pairs, which is
    exploded and counted with a map-side combined aggregation.
    """
    raw = _records(spark, tables_dir).select(*S.RECORD_FIELDS)
    bad, any_bad = [], None
    for f in S.RECORD_FIELDS:
        raw_c = F.col(f)
        if f in S.CODEBOOK:
            invalid = encode(raw_c, S.CODEBOOK[f]).isNull()
        else:
            t = to_int(raw_c)
            lo, hi = S.DOMAINS[f]
            invalid = t.isNull() | (t < lo)
            if hi is not None:
                invalid = invalid | (t > hi)
        flagged = raw_c.isNotNull() & invalid
        any_bad = flagged if any_bad is None else any_bad | flagged
        bad.append(F.when(flagged, F.struct(F.lit(f).alias("field"), raw_c.alias("raw_value"))))
    cells = raw.where(any_bad).select(F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("_bad"))
    return cells.select(F.inline("_bad")).groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def _validation_sql() -> str:
    parts = []
    for f in S.RECORD_FIELDS:
        t = sql_typed(f)
        cond = f"({t}) IS NULL"
        if f not in S.CODEBOOK:
            lo, hi = S.DOMAINS[f]
            cond += f" OR ({t}) < {lo}"
            if hi is not None:
                cond += f" OR ({t}) > {hi}"
        parts.append(f"SELECT '{f}' AS field, {q(f)} AS raw_value FROM student_records "
                     f"WHERE {q(f)} IS NOT NULL AND ({cond})")
    return ("SELECT field, raw_value, CAST(count(*) AS BIGINT) AS rows FROM (" + " UNION ALL ".join(parts)
            + ") GROUP BY field, raw_value")


RECORD_VALIDATION_REPORT_SQL = _validation_sql()


def incomplete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with a null in any of the 33 fields, and how many."""
    return profile.incomplete_rows(_records(spark, tables_dir), S.RECORD_FIELDS,
                                   ["source_file", "line_no", "student_id"])


_NULLS_SQL = " + ".join(f"CAST({q(f)} IS NULL AS INTEGER)" for f in S.RECORD_FIELDS)
INCOMPLETE_RECORDS_SQL = (
    f"SELECT source_file, line_no, student_id, CAST({_NULLS_SQL} AS INTEGER) AS n_null_fields "
    f"FROM student_records WHERE {_NULLS_SQL} > 0"
)


def profile_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district: rows, students, incomplete rows and final-mark outcomes."""
    df = _records(spark, tables_dir)
    g3 = to_int(F.col("G3"))
    return df.groupBy("district").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("student_id").alias("students"),
        F.count_if(clean.any_null(S.RECORD_FIELDS)).alias("incomplete"),
        F.count_if(g3 >= S.PASS_MARK).alias("passed"),
        F.count_if(g3 < S.PASS_MARK).alias("failed"),
        F.count_if(g3.isNull()).alias("unknown"),
    )


PROFILE_BY_DISTRICT_SQL = f"""
SELECT district, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT student_id) AS BIGINT) AS students,
       CAST(count(*) FILTER (WHERE ({_NULLS_SQL}) > 0) AS BIGINT) AS incomplete,
       CAST(count(*) FILTER (WHERE {sql_int('G3')} >= 12) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE {sql_int('G3')} < 12) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE {sql_int('G3')} IS NULL) AS BIGINT) AS unknown
FROM student_records GROUP BY district
"""


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw records by arrival, then file, then line (a top-k, not a sort)."""
    return _records(spark, tables_dir).orderBy("received_at", "source_file", "line_no").limit(n)


PREVIEW_ROWS_SQL = "SELECT * FROM student_records ORDER BY received_at, source_file, line_no LIMIT 20"


def pass_fail_after_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per final-mark label once outliers are removed (null label included)."""
    df = clean.remove_outliers(clean.typed(_records(spark, tables_dir)))
    return df.groupBy(pass_label(F.col("G3"), S.PASS_MARK).alias("label")).agg(F.count(F.lit(1)).alias("rows"))


PASS_FAIL_AFTER_OUTLIERS_SQL = (
    f"WITH {typed_cte()} SELECT {sql_label(q('G3'))} AS label, CAST(count(*) AS BIGINT) AS rows "
    f"FROM typed WHERE {KEEP_SQL} GROUP BY 1"
)


def _grade_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean.remove_outliers(clean.typed(_records(spark, tables_dir)))
    return df.withColumns({
        "label": pass_label(F.col("G3"), S.PASS_MARK),
        "prediction": pass_label(F.col("G2"), S.PASS_MARK),
    })


def holdout_metrics_from_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule 'passes if the second-period mark passes', scored with the five metrics."""
    return evaluation.confusion_metrics(_grade_rule(spark, tables_dir), "label", "prediction")


_GRADE_RULE_CTE = (
    f"{typed_cte()}, s AS (SELECT district, {sql_label(q('G3'))} AS label, {sql_label(q('G2'))} AS prediction "
    f"FROM typed WHERE {KEEP_SQL}), c AS (SELECT {{by}} {CONFUSION_SQL} FROM s "
    f"WHERE label IS NOT NULL AND prediction IS NOT NULL {{group}})"
)
HOLDOUT_METRICS_FROM_GRADES_SQL = (
    "WITH " + _GRADE_RULE_CTE.format(by="", group="")
    + f" SELECT CAST(tp + fp + tn + fn AS BIGINT) AS n, tp, fp, tn, fn, {metrics_sql()} FROM c"
)


def confusion_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second-mark pass rule's confusion counts and metrics per district."""
    return evaluation.confusion_metrics(_grade_rule(spark, tables_dir), "label", "prediction", by=["district"])


CONFUSION_BY_DISTRICT_SQL = (
    "WITH " + _GRADE_RULE_CTE.format(by="district,", group="GROUP BY district")
    + f" SELECT district, CAST(tp + fp + tn + fn AS BIGINT) AS n, tp, fp, tn, fn, {metrics_sql()} FROM c"
)


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the most common final-mark label among outlier-free records."""
    df = clean.remove_outliers(clean.typed(_records(spark, tables_dir)))
    return evaluation.majority_baseline(df.withColumn("label", pass_label(F.col("G3"))), "label")


MAJORITY_BASELINE_SQL = f"""
WITH {typed_cte()}, s AS (SELECT {sql_label(q('G3'))} AS label FROM typed WHERE {KEEP_SQL} AND "G3" IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS failed,
       CASE WHEN count(*) FILTER (WHERE label = 1) >= count(*) FILTER (WHERE label = 0) THEN 1 ELSE 0 END AS majority_label,
       greatest(count(*) FILTER (WHERE label = 1), count(*) FILTER (WHERE label = 0)) / count(*) AS majority_share
FROM s
"""


CLEAN_COLUMNS = ("student_id", "school_year", "district", "received_at") + S.RECORD_FIELDS


RECORD_SCHEMA = (
    "student_id string, district string, received_at timestamp, source_file string, line_no int, "
    + ", ".join(f"{f} int" for f in S.RECORD_FIELDS) + ", status string, school_year int"
)


#: A file of the clean table holds no more rows, since a fit makes many times a file's size of them in memory.
ROWS_PER_FILE = 100_000


def write_clean_records(records: DataFrame, out_dir: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write the clean table and its quarantine below ``out_dir``; returns their path.

    The latest version of each student-year is typed and its marks labelled. Rows with a
    null among the 33 fields are quarantined as 'null field', rows breaking a keep-rule
    as 'outlier'; the rest are clean. All rows are written in one pass, partitioned by
    ``status`` ('clean' or the quarantine reason) and then by school year, so
    ``status=clean`` is the clean table (partitioned by school year) and the other
    statuses are the quarantine. The write replaces the previous run's output.
    Spark counts at least 4 MB for a file when it deals files out to tasks, so short files
    also bound the rows that a task gets, however well they are compressed.
    """
    latest = versions.latest_version(records)
    t = clean.label_marks(clean.typed(latest))
    status = (
        F.when(clean.any_null(S.RECORD_FIELDS), F.lit("null field"))
        .when(~F.coalesce(keep_condition(S.KEEP_RULES), F.lit(False)), F.lit("outlier"))
        .otherwise(F.lit("clean"))
    )
    out = t.select("student_id", "school_year", "district", "received_at", "source_file", "line_no",
                   *S.RECORD_FIELDS, status.alias("status"))
    path = f"{out_dir}/records"
    # Each task then writes to few of the partitions, and large ones are written by several tasks.
    # Ranges would need a sample first, and find the latest versions twice.
    out.hint("rebalance", "status", "school_year").write.mode("overwrite").option("maxRecordsPerFile", rows_per_file) \
        .partitionBy("status", "school_year").parquet(path)
    return path


def read_clean_records(spark: SparkSession, records_path: str) -> DataFrame:
    """The clean rows; none where every row was rejected."""
    return spark.read.schema(RECORD_SCHEMA).parquet(records_path).where("status = 'clean'").select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, records_path: str) -> DataFrame:
    """Rejected rows with their reason ('null field' or 'outlier')."""
    rows = spark.read.schema(RECORD_SCHEMA).parquet(records_path).where(F.col("status") != "clean")
    return rows.withColumnRenamed("status", "quarantine_reason")


def clean_records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the written table of typed, labelled, outlier-free latest records (plus quarantine)."""
    from tabflow.session import job_dir

    path = write_clean_records(_records(spark, tables_dir), job_dir(spark, "clean_records_table", tables_dir))
    return read_clean_records(spark, path)


_COMPLETE_SQL = " AND ".join(f"{q(f)} IS NOT NULL" for f in S.RECORD_FIELDS)
CLEAN_RECORDS_TABLE_SQL = f"""
WITH {LATEST_CTE}, {typed_cte(source='latest', labels=True)}
SELECT student_id, school_year, district, received_at, {FIELD_LIST}
FROM typed WHERE {_COMPLETE_SQL} AND {KEEP_SQL}
"""


def upsert_records_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the record history month by month into a table keyed by student and school year."""
    from tabflow.session import job_dir

    table = f"{job_dir(spark, 'upsert_records_incremental', tables_dir)}/table"
    return versions.upsert_by_month(spark, _records(spark, tables_dir), table)


UPSERT_RECORDS_INCREMENTAL_SQL = LATEST_RECORD_VERSION_SQL
