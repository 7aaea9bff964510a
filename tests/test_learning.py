"""Learned jobs: metrics agree with Spark's evaluators, models beat the majority class,
a reloaded model predicts the same, and the raw-row model equals the two-step scoring."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabflow import students as S
from tabflow.ml import models as M
from tabflow.plans import learning as L
from tabflow.plans import records as R
from tabflow.plans.feed import parse_feed_lines


def test_auc_ties_share_credit(spark):
    # Scores: positives 0.9, 0.5; negatives 0.5, 0.1 -> pairs: 1, 0.5, 1, 1 of 4.
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)]
    df = spark.createDataFrame(rows, "G3 int, score double")
    assert M.auc_from_scores(df, "G3") == pytest.approx(0.875)


def test_models_beat_majority_baseline(spark, tables_mid):
    table = L.feature_set_comparison(spark, tables_mid).collect()
    assert len(table) == 9
    for r in table:
        # Balanced classes: the majority class scores about one half.
        assert r.accuracy > 0.6, r
        assert r.n_train + r.n_test > 0


def test_reloaded_model_predicts_the_same(spark, tables_small):
    out = L.save_and_reload_model(spark, tables_small)
    assert out.count() > 0
    assert out.where(F.col("prediction") != F.col("prediction_reloaded")).count() == 0


def test_raw_row_model_equals_two_step_scoring(spark, tables_small):
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import LinearSVCModel

    from tabflow.operators import clean

    paths = L.train_scoring_model(spark, tables_small)
    rows = parse_feed_lines(spark, tables_small)
    raw = PipelineModel.load(paths["raw"]).transform(rows).select("file_name", "line_no", "prediction")
    svm = LinearSVCModel.load(paths["svm"])
    ex = clean.cleaned_examples(rows, S.SCORING_FEATURES, require_label=False)
    two = svm.transform(M.assemble(ex, S.SCORING_FEATURES, keep=["file_name", "line_no"])).select(
        "file_name", "line_no", "prediction")
    assert raw.count() == two.count() > 0
    assert raw.exceptAll(two).count() == 0


def test_clean_table_matches_sql(spark, tables_odd):
    from tests.oracle import assert_same

    assert_same(R.clean_records_table(spark, tables_odd), R.CLEAN_RECORDS_TABLE_SQL, tables_odd)


def test_feature_vectors_hold_the_typed_values(spark, tables_small):
    from pyspark.ml.functions import vector_to_array

    from tabflow.plans.sqltext import KEEP_SQL, q, typed_cte
    from tests.oracle import duck

    got = L.feature_vectors(spark, tables_small).select(
        "source_file", "line_no", "G3", vector_to_array("features").alias("v"))
    feats = S.FEATURE_SETS["g1"]
    rows = {(r.source_file, r.line_no, r.G3, tuple(int(x) for x in r.v)) for r in got.collect()}
    complete = " AND ".join(f"{q(f)} IS NOT NULL" for f in list(feats) + ["G3"])
    sql = (f"WITH {typed_cte(labels=True)} SELECT source_file, line_no, {q('G3')}, {', '.join(q(f) for f in feats)} "
           f"FROM typed WHERE {KEEP_SQL} AND {complete}")
    want = {(r[0], r[1], r[2], tuple(r[3:])) for r in duck(sql, tables_small).itertuples(index=False, name=None)}
    assert rows == want and len(rows) > 0


def test_grid_has_every_candidate_once(spark, tables_small):
    table = L.model_grid_comparison(spark, tables_small).collect()
    keys = {(r.feature_set, r.model, r.params) for r in table}
    assert len(table) == len(keys) == 38
    for fs in ("base", "g1"):
        sizes = {(r.n_train, r.n_test) for r in table if r.feature_set == fs}
        assert len(sizes) == 1  # one shared split per feature set


def test_one_fit_serves_candidates_that_it_cannot_tell_apart(spark, tables_small, monkeypatch):
    h = L.holdout(spark.read.parquet(f"{tables_small}/student_records.parquet"), "base")
    candidates = [{"maxIter": 2, "threshold": 0.5}, {"maxIter": 50, "threshold": 0.4}, {"maxIter": 150, "threshold": 0.55}]
    passed = lambda fitted: fitted.transform(h.test).agg(F.sum("prediction")).first()[0]
    alone = [passed(h.fit("logistic", p)) for p in candidates]
    fitted, fit = [], h.fit
    monkeypatch.setattr(h, "fit", lambda model, p: fitted.append(p["maxIter"]) or fit(model, p))
    assert [passed(m) for m in h.fit_all("logistic", candidates)] == alone and len(set(alone)) == 3
    assert fitted == [150, 2]
    h.release()


def test_forest_reruns_agree(spark, tables_small):
    h = L.holdout(spark.read.parquet(f"{tables_small}/student_records.parquet"), "base")
    params = S.STUDY_CHOICES["base"]["forest"]
    a = h.fit("forest", params).transform(h.test).select("source_file", "line_no", "prediction")
    b = h.fit("forest", params).transform(h.test).select("source_file", "line_no", "prediction")
    assert a.count() > 0 and a.exceptAll(b).count() == 0
    h.release()


def test_forest_is_the_same_on_any_number_of_cores(tables_small):
    import subprocess
    import sys

    fit = (
        "import sys; from tabflow.session import local_session; from tabflow.plans import learning as L; from tabflow import students as S\n"
        "spark = local_session(cores=sys.argv[1]); h = L.holdout(spark.read.parquet(sys.argv[2]), 'base')\n"
        "print(hash(h.fit('forest', S.STUDY_CHOICES['base']['forest']).toDebugString.split(chr(10), 1)[1]))"
    )
    run = lambda cores: subprocess.run([sys.executable, "-c", fit, cores, f"{tables_small}/student_records.parquet"], capture_output=True, text=True, check=True,
                                       env=os.environ | {"PYTHONHASHSEED": "0", "PYTHONPATH": os.getcwd()}).stdout.split()[-1]
    assert run("1") == run("4")


def test_training_partitions_follow_the_rows():
    assert [M.partitions_for(n) for n in (0, 800_000, 800_001, 10**9)] == [4, 4, 5, 5_000]


def test_a_stop_before_promotion_keeps_the_saved_model(spark, tmp_path):
    from pyspark.ml.classification import LinearSVCModel
    from pyspark.ml.linalg import Vectors

    from tabflow.ml.persistence import current_version, promote, save_version

    store = str(tmp_path / "store")
    fit = lambda turn: M.estimator("svm", S.SCORING_SVM).fit(
        spark.createDataFrame([(i % 2, Vectors.dense(turn * (i % 2), 1.0)) for i in range(20)], ["G3", "features"]))
    assert current_version(spark, store) is None
    first, second = save_version(fit(1.0), store), save_version(fit(-1.0), store)
    promote(spark, store, first)
    # The second model is saved, but the run stopped before it was promoted.
    assert current_version(spark, store).endswith(first.rsplit("/", 1)[1])
    promote(spark, store, second)
    assert LinearSVCModel.load(current_version(spark, store)).coefficients[0] < 0


def test_failure_warning_ranks_the_test_year(spark, tables_mid):
    got = L.next_year_failure_warning(spark, tables_mid)
    latest = R.latest_record_version(spark, tables_mid)
    last = latest.agg(F.max("school_year")).first()[0]
    assert got.count() == latest.where(F.col("school_year") >= last - 1).count()
    assert got.where("fail_risk is null or fail_risk < 0 or fail_risk > 1").count() == 0
    assert got.where((F.col("school_year") == last) & F.col("failed_next").isNotNull()).count() == 0
    assert M.auc_from_scores(got.where(F.col("school_year") == last - 1), "failed_next", "fail_risk") >= 0.7
    again = L.next_year_failure_warning(spark, tables_mid)
    assert got.exceptAll(again).count() == 0


def test_failed_next_takes_the_following_year_only(spark):
    rows = [("a", 2019, 10), ("a", 2020, 11), ("a", 2022, 15), ("a", 2023, None), ("b", 2019, 9), ("b", 2020, 12)]
    got = L.with_next_outcome(spark.createDataFrame(rows, "student_id string, school_year int, G3 int")).collect()
    assert {(r.student_id, r.school_year): r.failed_next for r in got} == {
        ("a", 2019): 1, ("a", 2020): None, ("a", 2022): None, ("a", 2023): None, ("b", 2019): 0, ("b", 2020): None}


def test_saved_model_is_trained_again_when_the_records_change(spark, tables_small, tmp_path):
    records = spark.read.parquet(f"{tables_small}/student_records.parquet")
    records.write.parquet(str(tmp_path / "student_records.parquet"))
    before = L.saved_scoring_model(spark, str(tmp_path))
    assert L.saved_scoring_model(spark, str(tmp_path)) is before
    records.where("school_year > 2018").write.mode("overwrite").parquet(str(tmp_path / "student_records.parquet"))
    assert L.saved_scoring_model(spark, str(tmp_path)) is not before


def test_a_fit_reads_few_files_in_a_task(spark, tmp_path):
    # So many short files that Spark would deal out dozens of them to each task.
    spark.range(0, 120, 1, 120).write.parquet(str(tmp_path / "examples"))
    stored = lambda: spark.read.parquet(str(tmp_path / "examples"))
    tasks = type("Tasks", (), {"fit": lambda self, examples: examples.rdd.getNumPartitions()})()
    assert M.fit_stored(tasks, stored()) >= 120 / 4
    assert tasks.fit(stored()) < 120 / 4
