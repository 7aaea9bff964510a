"""Record-history jobs against their result SQL, on the mid-size and the odd tables."""

from __future__ import annotations

import pytest

from tabflow.plans import records as R
from tests.oracle import assert_same

CASES = [
    (R.typed_records, R.TYPED_RECORDS_SQL),
    (R.regex_codebook_replacement, R.REGEX_CODEBOOK_REPLACEMENT_SQL),
    (R.categorical_encoding, R.CATEGORICAL_ENCODING_SQL),
    (R.bulk_int_cast, R.BULK_INT_CAST_SQL),
    (R.threshold_labels, R.THRESHOLD_LABELS_SQL),
    (R.outlier_removal, R.OUTLIER_REMOVAL_SQL),
    (R.keep_binary_labels, R.KEEP_BINARY_LABELS_SQL),
    (R.duplicate_line_report, R.DUPLICATE_LINE_REPORT_SQL),
    (R.dedupe_exact_repeats, R.DEDUPE_EXACT_REPEATS_SQL),
    (R.latest_record_version, R.LATEST_RECORD_VERSION_SQL),
    (R.resent_record_changes, R.RESENT_RECORD_CHANGES_SQL),
    (R.pass_rate_by_district_year, R.PASS_RATE_BY_DISTRICT_YEAR_SQL),
    (R.outlier_share_by_district, R.OUTLIER_SHARE_BY_DISTRICT_SQL),
    (R.record_validation_report, R.RECORD_VALIDATION_REPORT_SQL),
    (R.incomplete_records, R.INCOMPLETE_RECORDS_SQL),
    (R.profile_by_district, R.PROFILE_BY_DISTRICT_SQL),
    (R.pass_fail_after_outliers, R.PASS_FAIL_AFTER_OUTLIERS_SQL),
    (R.holdout_metrics_from_grades, R.HOLDOUT_METRICS_FROM_GRADES_SQL),
    (R.confusion_by_district, R.CONFUSION_BY_DISTRICT_SQL),
    (R.majority_baseline, R.MAJORITY_BASELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_odd(spark, tables_odd, job, sql):
    assert_same(job(spark, tables_odd), sql, tables_odd)


def test_preview_is_ordered(spark, tables_odd):
    n = assert_same(R.preview_rows(spark, tables_odd), R.PREVIEW_ROWS_SQL, tables_odd, ordered=True)
    assert n == 20


def test_upsert_by_month_equals_latest_and_resumes(spark, tables_small):
    """Month-by-month merge ends equal to the latest version; a rerun and a replayed month change nothing."""
    import tempfile

    from pyspark.sql import functions as F

    from tabflow.operators import versions

    records = spark.read.parquet(f"{tables_small}/student_records.parquet")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    # Apply only the months up to the end of 2018 first, as if the run had stopped there.
    early = records.where(versions.month_of("received_at") <= "2018-12")
    versions.upsert_by_month(spark, early, table)
    first = versions.applied_batches(spark, table)
    assert first and max(first) <= "2018-12"
    out = versions.upsert_by_month(spark, records, table)
    assert_same(out, R.LATEST_RECORD_VERSION_SQL, tables_small)
    # Nothing is due on a rerun, and merging one month again is harmless.
    before = versions.applied_batches(spark, table)
    month = records.where(versions.month_of("received_at") == sorted(first)[-1])
    assert_same(versions.upsert_by_month(spark, month, table), R.LATEST_RECORD_VERSION_SQL, tables_small)
    assert versions.applied_batches(spark, table) == before


def test_upsert_merges_a_month_that_was_still_filling(spark, tables_small):
    import tempfile

    from pyspark.sql import functions as F

    from tabflow.operators import versions

    records = spark.read.parquet(f"{tables_small}/student_records.parquet")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    month = records.where(versions.month_of("received_at") == "2018-07")
    versions.upsert_by_month(spark, month.where(F.col("line_no") % 2 == 0), table)
    got, want = versions.upsert_by_month(spark, month, table), versions.latest_version(month)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_clean_table_is_empty_where_no_row_is_clean(spark, tables_small):
    import tempfile

    from pyspark.sql import functions as F

    records = spark.read.parquet(f"{tables_small}/student_records.parquet").withColumn("G3", F.lit(None).cast("string"))
    path = R.write_clean_records(records, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert R.read_clean_records(spark, path).count() == 0


def test_clean_table_and_quarantine_partition_the_latest_rows(spark, tables_odd):
    import tempfile

    from pyspark.sql import functions as F

    records = spark.read.parquet(f"{tables_odd}/student_records.parquet")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    all_path = R.write_clean_records(records, out)
    clean_rows = R.read_clean_records(spark, all_path)
    quarantine = R.read_quarantine(spark, all_path)
    latest = R.latest_record_version(spark, tables_odd).count()
    n_clean = clean_rows.count()
    assert n_clean + quarantine.count() == latest
    reasons = {r[0] for r in quarantine.select("quarantine_reason").distinct().collect()}
    assert reasons == {"null field", "outlier"}
    # 'null field' wins over 'outlier': such rows have a null among the 33 fields.
    nulls = quarantine.where(F.col("quarantine_reason") == "null field")
    assert nulls.dropna(subset=["school", "G3", "age", "absences"]).where(
        F.col("quarantine_reason") == "outlier").count() == 0
    # Rewriting replaces the previous output instead of adding to it.
    R.write_clean_records(records, out)
    assert R.read_clean_records(spark, all_path).count() == n_clean


def test_files_of_the_clean_table_are_short(spark, tables_small):
    import tempfile

    from pyspark.sql import functions as F

    records = spark.read.parquet(f"{tables_small}/student_records.parquet")
    path = R.write_clean_records(records, tempfile.mkdtemp(prefix="run-", dir="/tmp"), rows_per_file=5)
    files = spark.read.parquet(path).groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] == 5


def test_latest_versions_are_found_once_for_the_clean_table(spark, tmp_path, monkeypatch):
    found, latest = spark.sparkContext.accumulator(0), R.versions.latest_version

    def counted(batches):
        for batch in batches:
            found.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(R.versions, "latest_version", lambda records: latest(records).mapInArrow(counted, records.schema))
    fields = [f"'1' AS `{f}`" for f in R.S.RECORD_FIELDS]
    records = spark.range(50).selectExpr("concat('S', id) AS student_id", "2020 + int(id % 3) AS school_year", "'D1' AS district", "'a.csv' AS source_file",
                                         "int(id) AS line_no", "timestamp'2024-01-01' AS received_at", *fields)
    R.write_clean_records(records, str(tmp_path))
    assert found.value == 50
