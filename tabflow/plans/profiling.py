"""Profiling jobs over the record history: shape, nulls, rules, statistics, modes,
box plots and correlations. Each reads the table once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow import students as S
from tabflow.functions import rule_name
from tabflow.operators import clean, profile
from tabflow.plans.sqltext import q, typed_cte
from tabflow.sources.tables import student_records


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.typed(student_records(spark, tables_dir).select(*S.RECORD_FIELDS))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and the column names and types of the record history."""
    return profile.table_shape(student_records(spark, tables_dir))


def _shape_sql() -> str:
    # Column names and types as stored (Spark type names).
    names = list(S.RECORD_META) + list(S.RECORD_FIELDS)
    types = {"school_year": "int", "line_no": "int", "received_at": "timestamp"}
    values = ", ".join(f"({i + 1}, '{n}', '{types.get(n, 'string')}')" for i, n in enumerate(names))
    return (f"SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM student_records) AS row_count "
            f"FROM (VALUES {values}) AS c(position, column_name, data_type)")


TABLE_SHAPE_SQL = _shape_sql()


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells per column of the raw records, and their total ('*')."""
    return profile.null_audit(student_records(spark, tables_dir))


def _null_audit_sql() -> str:
    names = list(S.RECORD_META) + list(S.RECORD_FIELDS)
    parts = [f"SELECT '{n}' AS column_name, CAST(count(*) FILTER (WHERE {q(n)} IS NULL) AS BIGINT) AS null_cells "
             f"FROM student_records" for n in names]
    body = " UNION ALL ".join(parts)
    return (f"WITH a AS ({body}) SELECT column_name, null_cells FROM a UNION ALL "
            f"SELECT '*', CAST(sum(null_cells) AS BIGINT) FROM a")


NULL_AUDIT_SQL = _null_audit_sql()


def outlier_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows matching each of the eighteen named outlier rules."""
    return profile.rule_counts(_typed(spark, tables_dir), S.OUTLIER_RULES)


OUTLIER_RULE_COUNTS_SQL = f"WITH {typed_cte()} " + " UNION ALL ".join(
    f"SELECT '{rule_name(r)}' AS rule, CAST(count(*) FILTER (WHERE {q(r[0])} {r[1]} {r[2]}) AS BIGINT) AS rows "
    f"FROM typed" for r in S.OUTLIER_RULES
)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per pass/fail label of each period mark (null labels included)."""
    labelled = clean.label_marks(_typed(spark, tables_dir))
    return profile.label_counts(labelled, S.MARK_FIELDS)


CLASS_COUNTS_SQL = f"WITH {typed_cte(labels=True)} " + " UNION ALL ".join(
    f"SELECT '{f}' AS field, {q(f)} AS label, CAST(count(*) AS BIGINT) AS rows FROM typed GROUP BY {q(f)}"
    for f in S.MARK_FIELDS
)


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each typed field."""
    return profile.summary_statistics(_typed(spark, tables_dir), S.RECORD_FIELDS)


SUMMARY_STATISTICS_SQL = f"WITH {typed_cte()} " + " UNION ALL ".join(
    f"SELECT '{f}' AS field, CAST(count({q(f)}) AS BIGINT) AS n, avg({q(f)}) AS mean, "
    f"CASE WHEN count({q(f)}) < 2 THEN NULL ELSE stddev_samp({q(f)}) END AS stddev, "
    f"min({q(f)}) AS min, max({q(f)}) AS max FROM typed"
    for f in S.RECORD_FIELDS
)


def column_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every most frequent value of each typed field, ties kept."""
    return profile.modes(profile.value_histogram(_typed(spark, tables_dir), S.RECORD_FIELDS))


_LONG_TYPED = " UNION ALL ".join(f"SELECT '{f}' AS field, {q(f)} AS value FROM typed" for f in S.RECORD_FIELDS)
COLUMN_MODES_SQL = f"""
WITH {typed_cte()}, l AS ({_LONG_TYPED}),
h AS (SELECT field, value, CAST(count(*) AS BIGINT) AS rows FROM l WHERE value IS NOT NULL GROUP BY field, value)
SELECT field, value, rows FROM h QUALIFY rows = max(rows) OVER (PARTITION BY field)
"""


def box_plot_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles, fences, whiskers and outlier counts per numeric field."""
    hist = profile.value_histogram(_typed(spark, tables_dir), S.NUMERIC_FIELDS)
    return profile.box_plot_statistics(hist, S.NUMERIC_FIELDS)


def _box_sql(source_cte: str | None = None) -> str:
    long_num = " UNION ALL ".join(f"SELECT '{f}' AS field, {q(f)} AS value FROM typed" for f in S.NUMERIC_FIELDS)
    names = ", ".join(f"('{f}')" for f in S.NUMERIC_FIELDS)
    return f"""
WITH {source_cte or typed_cte()}, bl AS ({long_num}), bv AS (SELECT * FROM bl WHERE value IS NOT NULL),
bq AS (SELECT field, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
              quantile_cont(value, 0.75) AS q3 FROM bv GROUP BY field),
bf AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM bq),
bw AS (SELECT bv.field, min(value) FILTER (WHERE value >= lower_fence) AS lower_whisker,
              max(value) FILTER (WHERE value <= upper_fence) AS upper_whisker,
              count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS outliers
       FROM bv JOIN bf USING (field) GROUP BY bv.field),
bnames AS (SELECT * FROM (VALUES {names}) AS t(field))
SELECT bnames.field, CAST(coalesce(bf.n, 0) AS BIGINT) AS n, CAST(q1 AS DOUBLE) AS q1, CAST(median AS DOUBLE) AS median,
       CAST(q3 AS DOUBLE) AS q3, CAST(iqr AS DOUBLE) AS iqr, CAST(lower_fence AS DOUBLE) AS lower_fence,
       CAST(upper_fence AS DOUBLE) AS upper_fence, CAST(lower_whisker AS INTEGER) AS lower_whisker,
       CAST(upper_whisker AS INTEGER) AS upper_whisker, CAST(coalesce(outliers, 0) AS BIGINT) AS outliers
FROM bnames LEFT JOIN bf USING (field) LEFT JOIN bw USING (field)
"""


BOX_PLOT_STATISTICS_SQL = _box_sql()


def approx_box_plot_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures from approximate quartiles, for inputs too large for exact ones."""
    return profile.approx_box_plot_statistics(_typed(spark, tables_dir), S.NUMERIC_FIELDS)


def grade_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each pair of period marks, over rows where both are set."""
    pairs = [("G1", "G2"), ("G1", "G3"), ("G2", "G3")]
    return profile.pearson_of_few(_typed(spark, tables_dir), pairs)


def _corr_sql(a: str, b: str) -> str:
    both = f"{q(a)} IS NOT NULL AND {q(b)} IS NOT NULL"
    va = f"var_pop(CAST({q(a)} AS DOUBLE)) FILTER (WHERE {both})"
    vb = f"var_pop(CAST({q(b)} AS DOUBLE)) FILTER (WHERE {both})"
    cov = f"covar_pop(CAST({q(a)} AS DOUBLE), CAST({q(b)} AS DOUBLE)) FILTER (WHERE {both})"
    n = f"count(*) FILTER (WHERE {both})"
    return f"CASE WHEN {n} < 2 OR {va} * {vb} = 0 THEN NULL ELSE {cov} / sqrt({va} * {vb}) END"


GRADE_CORRELATIONS_SQL = f"WITH {typed_cte()} " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(count(*) FILTER (WHERE {q(a)} IS NOT NULL AND {q(b)} IS NOT NULL) "
    f"AS BIGINT) AS n, {_corr_sql(a, b)} AS r FROM typed"
    for a, b in [("G1", "G2"), ("G1", "G3"), ("G2", "G3")]
)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix over the 33 typed fields, marks as pass/fail labels."""
    labelled = clean.label_marks(_typed(spark, tables_dir))
    return profile.correlation_matrix(labelled, S.RECORD_FIELDS)


def _matrix_sql() -> str:
    fields = S.RECORD_FIELDS
    parts = []
    for a in fields:
        for b in fields:
            if a == b:
                r = f"CASE WHEN count({q(a)}) < 2 OR var_pop(CAST({q(a)} AS DOUBLE)) = 0 THEN NULL ELSE 1.0 END"
            else:
                r = _corr_sql(a, b)
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM typed")
    return f"WITH {typed_cte(labels=True)} " + " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _matrix_sql()


def strong_correlation_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.70) -> DataFrame:
    """Field pairs, each once in field order, with positive correlation above 0.70."""
    return profile.strong_pairs(correlation_matrix(spark, tables_dir), S.RECORD_FIELDS, threshold)


def _strong_sql() -> str:
    fields = S.RECORD_FIELDS
    parts = [
        f"SELECT '{fields[i]}' AS col_a, '{fields[j]}' AS col_b, {_corr_sql(fields[i], fields[j])} AS r FROM typed"
        for i in range(len(fields)) for j in range(i + 1, len(fields))
    ]
    return f"WITH {typed_cte(labels=True)}, m AS ({' UNION ALL '.join(parts)}) SELECT * FROM m WHERE r > 0.70"


STRONG_CORRELATION_PAIRS_SQL = _strong_sql()
