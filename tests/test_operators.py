"""Operators on small hand-built rows, covering the edge cases of each rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabflow import students as S
from tabflow.functions import encode, pass_label, to_int
from tabflow.operators import clean, profile, versions


def test_whole_value_encoding(spark):
    df = spark.createDataFrame([("mother",), ("other",), ("brother",), (None,), ("Mother",), ("mother ",)], "g string")
    got = [r[0] for r in df.select(encode(F.col("g"), S.CODEBOOK["guardian"])).collect()]
    assert got == [2, 0, None, None, None, None]


def test_substring_replacement_mangles_unknown_words(spark):
    df = spark.createDataFrame([("none", "brother", "GP")], "romantic string, guardian string, school string")
    rules = {f: S.REPLACEMENT_RULES[f] for f in ("romantic", "guardian", "school")}
    r = clean.replace_codebook_words(df, rules).collect()[0]
    assert (r.romantic, r.guardian, r.school) == ("0ne", "br0", "0")


def test_integer_cast(spark):
    vals = ["00", " 5 ", "x", "3.7", "12.0", "-1", "1O", "NA", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(to_int(F.col("v"))).collect()] == [0, 5, None, None, None, -1, None, None, None, None]


def test_threshold_labels(spark):
    df = spark.createDataFrame([(v,) for v in [0, 11, 12, 19, 20, None, 25, -3]], "m int")
    assert [r[0] for r in df.select(pass_label(F.col("m"))).collect()] == [0, 0, 1, 1, 1, None, 1, 0]


def test_outlier_boundary(spark):
    rows = [(15, 1, 16, 1), (15, 1, 17, 1), (15, 1, None, 1), (22, 1, 0, 1), (15, 4, 0, 1), (15, 1, 0, 5)]
    df = spark.createDataFrame(rows, "age int, traveltime int, absences int, Dalc int")
    kept = clean.remove_outliers(df).collect()
    assert [(r.age, r.absences) for r in kept] == [(15, 16)]


def test_exact_quartiles_and_whiskers(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 4, 10]], "x int")
    r = profile.box_plot_statistics(profile.value_histogram(df, ["x"]), ["x"]).collect()[0]
    assert (r.q1, r.median, r.q3) == (1.75, 3.0, 5.5)
    assert r.iqr == 3.75 and r.lower_fence == -3.875 and r.upper_fence == 11.125
    assert (r.lower_whisker, r.upper_whisker, r.outliers, r.n) == (1, 10, 0, 4)


def test_box_plot_of_empty_field(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "x int, y int")
    rows = {r.field: r for r in profile.box_plot_statistics(profile.value_histogram(df, ["x", "y"]), ["x", "y"]).collect()}
    assert rows["x"].n == 0 and rows["x"].q1 is None and rows["x"].outliers == 0
    assert rows["y"].n == 2 and rows["y"].median == 1.5


def test_tied_modes(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 2, 2, 3, None]], "x int")
    got = sorted((r.value, r.rows) for r in profile.modes(profile.value_histogram(df, ["x"])).collect())
    assert got == [(1, 2), (2, 2)]


def test_pairwise_complete_correlation_and_constant(spark):
    df = spark.createDataFrame([(1, 5, 3), (2, 7, 3), (4, 8, 3), (9, None, 3)], "a int, b int, c int")
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in profile.pearson(df, [("a", "b"), ("a", "c")]).collect()}
    assert got[("a", "b")][0] == 3 and got[("a", "b")][1] == pytest.approx(0.928571, abs=1e-6)
    assert got[("a", "c")] == (4, None)


def test_matrix_symmetric_and_strong_pairs_positive_only(spark):
    df = spark.createDataFrame([(1, -1, 2), (2, -2, 4), (3, -3, 7)], "a int, b int, c int")
    m = profile.correlation_matrix(df, ["a", "b", "c"])
    r = {(x.col_a, x.col_b): x.r for x in m.collect()}
    assert len(r) == 9 and r[("a", "a")] == 1.0
    assert all(r[(p, q)] == pytest.approx(r[(q, p)]) for p, q in r)
    strong = {(x.col_a, x.col_b) for x in profile.strong_pairs(m, ["a", "b", "c"]).collect()}
    assert strong == {("a", "c")}  # a and b correlate at -1, which is not reported


def test_null_audit_counts_cells_not_empty_strings(spark):
    df = spark.createDataFrame([("", None), (None, None), ("x", "y")], "a string, b string")
    got = {r.column_name: r.null_cells for r in profile.null_audit(df).collect()}
    assert got == {"a": 1, "b": 2, "*": 3}


def test_latest_version_ties_and_order(spark):
    rows = [("s", 2020, "2021-01-01 00:00:00", "f1", 5, "10"), ("s", 2020, "2021-01-01 00:00:00", "f2", 1, "12"),
            ("s", 2020, "2020-06-01 00:00:00", "f9", 9, "8"), ("t", 2020, "2020-01-01 00:00:00", "f1", 2, None)]
    df = spark.createDataFrame(rows, "student_id string, school_year int, received_at string, source_file string, "
                                     "line_no int, G3 string").withColumn("received_at", F.to_timestamp("received_at"))
    got = {r.student_id: (r.source_file, r.G3) for r in versions.latest_version(df).collect()}
    assert got == {"s": ("f2", "12"), "t": ("f1", None)}
    changes = versions.resent_changes(df).collect()
    assert len(changes) == 1 and (changes[0].versions, changes[0].first_g3, changes[0].last_g3) == (3, "8", "12")
    assert changes[0].g3_changed is True


def test_cleaning_plan_is_one_scan_without_python(spark, tables_small):
    df = clean.cleaned_examples(spark.read.parquet(f"{tables_small}/student_records.parquet"), S.FEATURE_SETS["g1"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_running_totals_equal_a_plain_window(spark):
    import random

    from pyspark.sql import Window

    from tabflow.operators.ordering import running_totals

    rng = random.Random(7)
    # Made-up rows: an order key with ties broken by a unique name, and two counts.
    rows = [(rng.randint(0, 50), f"f{i:04d}", rng.randint(0, 9), rng.randint(0, 3)) for i in range(800)]
    df = spark.createDataFrame(rows, "t int, name string, a int, b int").repartition(5)
    got = {(r.t, r.name): (r.a, r.b) for r in running_totals(df, ["t", "name"], ["a", "b"]).collect()}
    w = Window.orderBy("t", "name").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.t, r.name): (r.a, r.b) for r in df.select("t", "name", F.sum("a").over(w).alias("a"),
                                                         F.sum("b").over(w).alias("b")).collect()}
    assert got == want


def test_running_totals_of_many_rows_with_another_column(spark):
    from tabflow.operators.ordering import running_totals

    rows = spark.range(400_000).select((F.col("id") * 7919 % 400_000).alias("t"), F.lit(1).alias("one"), F.sha1(F.col("id").cast("string")).alias("other"))
    assert running_totals(rows, ["t"], ["one"]).where(F.col("one") != F.col("t") + 1).count() == 0


def test_long_lines_split_in_time(spark):
    from tabflow.functions import split_fields

    # Made-up lines: 20,000 separators, outside and inside quotes, and one with the splitter's own mark.
    lines = {";" * 20_000: 20_001, '"a;b";' * 20_000: 20_001, 'x\x01s;"a;b";c\x01': 3}
    df = spark.createDataFrame([(k, n) for k, n in lines.items()], "line string, n int")
    rows = df.select("n", split_fields(F.col("line")).alias("f")).collect()
    assert all(len(r.f) == r.n for r in rows)
    assert [r.f for r in rows if r.n == 3] == [["x\x01s", '"a;b"', "c\x01"]]


def test_correlations_of_an_empty_table_are_null(spark):
    from tabflow.operators import profile

    df = spark.createDataFrame([], "a int, b int")
    for table in (profile.correlation_matrix(df, ["a", "b"]), profile.pearson_of_few(df, [("a", "b")])):
        assert table.count() > 0 and table.where("r is not null").count() == 0


def test_repeats_are_looked_for_once_rows_are_dealt_out(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("A", 1), ("a ", None)], "name string, mark int")
    distinct = versions.dedupe_exact(df)
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    # The plan lists later steps first: nothing is aggregated below the shuffle.
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
    assert sorted(distinct.collect(), key=str) == sorted(df.distinct().collect(), key=str)


def test_newest_versions_of_a_month_take_one_shuffle(spark):
    rows = [("s1", 2020, "2020-01", 1, "f", 1), ("s1", 2020, "2020-01", 2, "f", 2), ("s1", 2020, "2020-02", 3, "g", 1),
            (None, 2020, "2020-01", 1, "f", 3), (None, 2020, "2020-01", 1, "f", 4)]
    df = spark.createDataFrame(rows, "student_id string, school_year int, batch string, received_at int, source_file string, line_no int")
    newest = versions.latest_in_month(df)
    assert newest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.student_id or "", r.batch, r.line_no) for r in newest.collect()) == [("", "2020-01", 4), ("s1", "2020-01", 2), ("s1", "2020-02", 1)]
