"""Learned jobs: feature vectors, holdout evaluation of the three classifier families,
model and feature-set comparisons, the full batch study, score-based AUC, and saved
models for scoring.

The examples of a feature set are: outlier-free typed rows with the marks labelled,
rows with a null among the used fields dropped, the larger final-mark class
undersampled (keyed draw), then a keyed 70/30 split. Both random steps are keyed on the
export line with different seeds, so they are repeatable and independent.
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LinearSVCModel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow import students as S
from tabflow.ml import models as M
from tabflow.ml.persistence import current_version, promote, raw_row_model, save_overwrite, save_version
from tabflow.operators import clean, evaluation, feed, profile, sampling, versions
from tabflow.operators.ordering import running_totals
from tabflow.plans import records as R
from tabflow.plans.feed import parse_feed_lines
from tabflow.session import files_mark, job_dir, written
from tabflow.sources.tables import feed_files, feed_lines, student_records, table_path

LINE_KEY = ("source_file", "line_no")
FAMILIES = ("logistic", "forest", "svm")
METRIC_COLUMNS = ("feature_set", "model", "params", "n_train", "n_test", "tp", "fp", "tn", "fn",
                  "accuracy", "precision_0", "recall_0", "f1", "auc_hard")


def examples(records: DataFrame, features: Sequence[str]) -> DataFrame:
    """Outlier-free typed rows, marks labelled, rows with a null among the used fields dropped."""
    return clean.cleaned_examples(records, features)


def holdout(records: DataFrame, feature_set: str, seed: int | None = None) -> M.Holdout:
    """Balanced, split examples of one feature set, persisted for reuse."""
    features = S.FEATURE_SETS[feature_set]
    return _holdout_of(examples(records, features), features, S.SPLIT_SEEDS[feature_set] if seed is None else seed)


def _holdout_of(ex: DataFrame, features: Sequence[str], split_seed: int) -> M.Holdout:
    sizes = sampling.class_sizes(ex, S.LABEL)
    balanced = sampling.balance_classes(ex, S.LABEL, S.BALANCE_SEED, LINE_KEY, sizes=sizes)
    split = sampling.split_column(S.SPLIT_WEIGHTS, split_seed, LINE_KEY, ("train", "test"))
    return M.Holdout(balanced.withColumn("split", split), features, LINE_KEY, rows=2 * min(sizes.values()))


def _evaluate(records: DataFrame, runs: Mapping[str, Sequence[tuple[str, Mapping]]]) -> DataFrame:
    """One metrics row per (feature set, model, params); each feature set's split is shared."""
    cleaned = clean.remove_outliers(clean.label_marks(clean.typed(records)))
    return _evaluate_cleaned(written(cleaned.select(*LINE_KEY, *S.RECORD_FIELDS), "cleaned_records"), runs)


#: Most fits at a time, and about how many examples they may hold in memory together.
FIT_PARALLELISM = 8
EXAMPLES_AT_ONCE = 40_000_000


def _collect_metrics(spark: SparkSession, plans) -> DataFrame:
    """Evaluate every candidate, keep the small metrics table, then free the cached examples.

    Candidates of all feature sets are fitted concurrently (as MLlib's tuning ``parallelism``
    does): an iterative fit issues one small job per iteration, so concurrent fits keep the
    cluster busy. Each fit holds its examples in memory, so fewer run at a time the more
    examples there are; a fit whose examples do not fit in is slowed down many times over.
    Candidates that one fit serves share it. The table has one row per candidate, so it is
    brought to the driver and rebuilt as a local DataFrame. Rows keep the order of the candidates.
    """
    from concurrent.futures import ThreadPoolExecutor

    work = [(h, feature_set, candidates, model, places) for h, feature_set, candidates in plans for model, places in M.fitted_together(candidates)]
    largest = max([1, *(h.rows for h, _, _ in plans)])

    def one(item):
        h, feature_set, candidates, model, places = item
        return [r.select(*METRIC_COLUMNS).first() for r in h.evaluate(feature_set, model, [candidates[i][1] for i in places])]

    rows = {}
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(FIT_PARALLELISM, len(work), EXAMPLES_AT_ONCE // largest))) as pool:
            for (_, feature_set, _, _, places), result in zip(work, pool.map(one, work)):
                rows.update({(feature_set, i): r for i, r in zip(places, result)})
    finally:
        for h, _, _ in plans:
            h.release()
    return spark.createDataFrame([rows[feature_set, i] for _, feature_set, candidates in plans for i in range(len(candidates))], _METRIC_SCHEMA)


_METRIC_SCHEMA = (
    "feature_set string, model string, params string, n_train bigint, n_test bigint, tp bigint, fp bigint, "
    "tn bigint, fn bigint, accuracy double, precision_0 double, recall_0 double, f1 double, auc_hard double"
)


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled examples of feature set g1: the final-mark label and a 31-element vector."""
    features = S.FEATURE_SETS["g1"]
    ex = examples(student_records(spark, tables_dir), features)
    return M.assemble(ex, features, keep=LINE_KEY)


def logistic_regression_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binomial logistic regression on the base features (50 iterations, threshold 0.55)."""
    return _evaluate(student_records(spark, tables_dir), {"base": [("logistic", S.STUDY_CHOICES["base"]["logistic"])]})


def random_forest_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random forest (10 trees, depth 5, a third of the features per split) on the base features."""
    return _evaluate(student_records(spark, tables_dir), {"base": [("forest", S.STUDY_CHOICES["base"]["forest"])]})


def linear_svm_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM (10 iterations, no regularisation, margin threshold 0.5) on the base features."""
    return _evaluate(student_records(spark, tables_dir), {"base": [("svm", S.STUDY_CHOICES["base"]["svm"])]})


def _grid() -> list[tuple[str, Mapping]]:
    return ([("logistic", p) for p in S.LOGISTIC_CANDIDATES] + [("forest", p) for p in S.FOREST_CANDIDATES]
            + [("svm", p) for p in S.SVM_CANDIDATES])


def model_grid_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hand-tried candidate on one holdout per feature set (base and g1): 38 rows."""
    return _evaluate(student_records(spark, tables_dir), {"base": _grid(), "g1": _grid()})


def feature_set_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same three models on the base, g1 and g1g2 feature sets: 9 rows."""
    fixed = [(m, S.STUDY_CHOICES["base"][m]) for m in FAMILIES]
    return _evaluate(student_records(spark, tables_dir), {fs: fixed for fs in ("base", "g1", "g1g2")})


def batch_classification_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full batch study, with its side reports and written metrics table.

    Reports the null audit of the raw records and the outlier rule counts of the typed
    records, then trains and tests the chosen three models on base and g1. The six-row
    metrics table is written below the job's folder and read back.
    """
    out_dir = job_dir(spark, "batch_classification_study", tables_dir)
    records = student_records(spark, tables_dir)
    profile.null_audit(records).write.mode("overwrite").parquet(f"{out_dir}/null_audit")
    profile.rule_counts(clean.typed(records), S.OUTLIER_RULES).write.mode("overwrite").parquet(f"{out_dir}/outlier_rule_counts")
    table = _evaluate(records, {fs: [(m, S.STUDY_CHOICES[fs][m]) for m in FAMILIES] for fs in ("base", "g1")})
    table.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def _evaluate_cleaned(cleaned: DataFrame, runs) -> DataFrame:
    plans = []
    for feature_set, candidates in runs.items():
        features = S.FEATURE_SETS[feature_set]
        ex = clean.drop_incomplete(cleaned, list(features) + [S.LABEL])
        plans.append((_holdout_of(ex, features, S.SPLIT_SEEDS[feature_set]), feature_set, candidates))
    return _collect_metrics(cleaned.sparkSession, plans)


def single_model_train_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, balance, split and fit one linear SVM on feature set g1; holdout metrics.

    The elapsed wall time of the run is written next to the metrics, as one JSON line in ``elapsed``.
    """
    start = time.monotonic()
    out_dir = job_dir(spark, "single_model_train_evaluate", tables_dir)
    table = _evaluate(student_records(spark, tables_dir), {"g1": [("svm", S.SCORING_SVM)]})
    table.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    elapsed = time.monotonic() - start
    spark.createDataFrame([(json.dumps({"elapsed_sec": round(elapsed, 3)}),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{out_dir}/elapsed")
    return spark.read.parquet(f"{out_dir}/metrics")


def score_based_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area from continuous scores next to the hard-prediction area, for the three base models.

    The three models are fitted concurrently on the shared cached split; each gives one
    row, so the small table is kept and the cache released.
    """
    from concurrent.futures import ThreadPoolExecutor

    h = holdout(student_records(spark, tables_dir), "base")

    def one(model: str):
        fitted = h.fit(model, S.STUDY_CHOICES["base"][model])
        pred = M.class_one_score(fitted.transform(h.test))
        hard = evaluation.confusion_metrics(pred, S.LABEL, "prediction").first()["auc_hard"]
        return [(model, h.n_test, M.auc_from_scores(pred, S.LABEL), hard)]

    rows = []
    try:
        with ThreadPoolExecutor(max_workers=len(FAMILIES)) as pool:
            for result in pool.map(one, FAMILIES):
                rows += result
    finally:
        h.release()
    return spark.createDataFrame(rows, "model string, n_test bigint, auc_score double, auc_hard double")


# Models for scoring the feed: a linear SVM on the clean table, features base + G1, G2 labels.

def scoring_model_dir(spark: SparkSession, tables_dir: str) -> str:
    return job_dir(spark, "scoring_model", tables_dir)


def train_scoring_model(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Build the clean table, fit the scoring SVM on all of it, and save it twice.

    ``svm`` is the classifier alone (it takes assembled feature vectors); ``raw`` is the
    same fitted classifier behind the cleaning and assembly stages, taking raw text rows.
    Both are saved with overwrite; the paths are returned.
    """
    out = scoring_model_dir(spark, tables_dir)
    clean_path = R.write_clean_records(student_records(spark, tables_dir), f"{out}/clean_records")
    rows = R.read_clean_records(spark, clean_path)
    train = M.assemble(rows, S.SCORING_FEATURES)
    svm = M.fit_stored(M.estimator("svm", S.SCORING_SVM), train)
    paths = {"svm": f"{out}/svm", "raw": f"{out}/raw", "clean": clean_path}
    save_overwrite(svm, paths["svm"])
    save_overwrite(raw_row_model(svm, S.SCORING_FEATURES), paths["raw"])
    _TRAINED[_training_key(spark, tables_dir)] = paths
    return paths


_TRAINED: dict[tuple[str, ...], dict[str, str]] = {}


def _training_key(spark: SparkSession, tables_dir: str) -> tuple[str, ...]:
    """Changes with the application and with the files of the records that the model learns from."""
    return spark.sparkContext.applicationId, tables_dir.rstrip("/"), files_mark(spark, table_path(tables_dir, "student_records"))


def saved_scoring_model(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Paths of the scoring model saved for these tables in this Spark application,
    training and saving it first if that has not happened since the records last changed."""
    key = _training_key(spark, tables_dir)
    if key not in _TRAINED:
        _TRAINED[key] = train_scoring_model(spark, tables_dir)
    return _TRAINED[key]


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the fitted scoring SVM next to those of its saved and reloaded copy."""
    out = job_dir(spark, "save_and_reload_model", tables_dir)
    clean_path = R.write_clean_records(student_records(spark, tables_dir), f"{out}/clean_records")
    rows = M.assemble(R.read_clean_records(spark, clean_path), S.SCORING_FEATURES, keep=["student_id", "school_year"])
    svm = M.fit_stored(M.estimator("svm", S.SCORING_SVM), rows)
    path = f"{out}/svm_roundtrip"
    save_overwrite(svm, path)
    reloaded = LinearSVCModel.load(path)
    a = svm.transform(rows).select("student_id", "school_year", "features", "prediction")
    b = reloaded.setPredictionCol("prediction_reloaded").transform(a)
    return b.select("student_id", "school_year", "prediction", "prediction_reloaded")


def raw_row_scoring_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows scored by the saved raw-row model (cleaning inside the model, no final mark needed)."""
    paths = saved_scoring_model(spark, tables_dir)
    model = PipelineModel.load(paths["raw"])
    return model.transform(parse_feed_lines(spark, tables_dir)).select("file_name", "line_no", "prediction")


def batch_scoring_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every student-year, cleaned without needing a final mark, scored by the saved SVM."""
    paths = saved_scoring_model(spark, tables_dir)
    model = LinearSVCModel.load(paths["svm"])
    latest = versions.latest_version(student_records(spark, tables_dir))
    ex = clean.cleaned_examples(latest, S.SCORING_FEATURES, require_label=False)
    return model.transform(M.assemble(ex, S.SCORING_FEATURES, keep=["student_id", "school_year"])).select(
        "student_id", "school_year", "prediction")


PROMOTION_SCHEMA = (
    "model string, n_train bigint, n_test bigint, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, "
    "precision_0 double, recall_0 double, f1 double, auc_hard double, promoted boolean"
)


def delivered_examples(files: DataFrame, lines: DataFrame, tenths: int = 7) -> DataFrame:
    """Marked feed rows as examples, with ``later``: whether their file is past the first ``tenths`` tenths of files by arrival.

    Copies of earlier deliveries are left out.
    """
    # Written before the joins: the optimizer takes minutes to carry the cleaning's conditions through them.
    rows = written(M.assemble(clean.cleaned_examples(feed.parse_lines(lines), S.SCORING_FEATURES), S.SCORING_FEATURES, keep=["file_name"]), "marked_rows")
    rows = rows.join(feed.duplicate_files(files, lines), "file_name", "left_anti")
    marked = rows.select("file_name").distinct().join(files.select("file_name", "arrived_at"), "file_name", "left").withColumn("place", F.lit(1))
    marked = written(marked, "delivered_files")
    placed = running_totals(marked, ["arrived_at", "file_name"], ["place"])
    late = placed.select("file_name", (F.col("place") > tenths * marked.count() // 10).alias("later"))
    return rows.join(late, "file_name").drop("file_name")


def model_store(spark: SparkSession, tables_dir: str) -> str:
    """The folder whose current version is the classifier last promoted for these tables."""
    return f"{job_dir(spark, 'retrain_and_promote_model', tables_dir)}/store"


def retrain_and_promote_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the scoring classifier with delivered rows; it replaces the saved one if it does better on later deliveries."""
    store = model_store(spark, tables_dir)
    history = R.read_clean_records(spark, R.write_clean_records(student_records(spark, tables_dir), f"{store}/clean_records"))
    delivered = written(delivered_examples(feed_files(spark, tables_dir), feed_lines(spark, tables_dir)), "delivered_examples")
    old = M.assemble(history, S.SCORING_FEATURES)
    test, new = delivered.where("later").drop("later"), delivered.where("not later").drop("later")
    n_test, rows, saved = test.count(), [], {}
    for name, examples_of in (("current", old), ("retrained", old.unionByName(new))):
        model = M.fit_stored(M.estimator("svm", S.SCORING_SVM), examples_of)
        saved[name] = save_version(model, store)
        if name == "current":
            promote(spark, store, saved[name])
        rows += M.holdout_row(model, test, S.LABEL, {"model": name}, examples_of.count(), n_test).collect()
    current, retrained = rows
    best = "retrained" if (retrained.accuracy or 0) > (current.accuracy or 0) else "current"
    promote(spark, store, saved[best])
    return spark.createDataFrame([(*r, r.model == best) for r in rows], PROMOTION_SCHEMA)


def promoted_model(spark: SparkSession, tables_dir: str) -> LinearSVCModel:
    """The classifier that ``retrain_and_promote_model`` left as the saved one."""
    return LinearSVCModel.load(current_version(spark, model_store(spark, tables_dir)))


def with_next_outcome(students: DataFrame, mark: str = "G3") -> DataFrame:
    """Add failed_next: 1 if the student fails the following school year, 0 if not, null if that mark is not known."""
    following = F.lead(F.struct("school_year", mark)).over(Window.partitionBy("student_id").orderBy("school_year"))
    known = F.col("_next.school_year") == F.col("school_year") + 1
    return students.withColumn("_next", following).withColumn("failed_next", F.when(known, (F.col(f"_next.{mark}") < S.PASS_MARK).cast("int"))).drop("_next")


def next_year_failure_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each student of the last two years is to fail the next one.

    A forest learns from all years whose outcome was known two years before the last. The year
    before the last is its test; how well it does there is written to ``metrics`` in the job's
    folder. A missing value is a value of its own below all others, so no row is left out.
    """
    students = clean.typed(versions.latest_version(student_records(spark, tables_dir)))
    rows = written(with_next_outcome(students).select("student_id", "school_year", "failed_next", *S.RECORD_FIELDS), "failure_warning")
    last = rows.agg(F.max("school_year")).first()[0]
    if last is None:
        return rows.select("student_id", "school_year", F.lit(None).cast("double").alias("fail_risk"), "failed_next")
    filled = rows.withColumns({f: F.coalesce(f, F.lit(-1)) for f in S.RECORD_FIELDS})
    known, asked = filled.where((F.col("school_year") <= last - 2) & F.col("failed_next").isNotNull()), filled.where(F.col("school_year") >= last - 1)
    sizes = sampling.class_sizes(known, "failed_next")
    if not all(sizes.values()):
        return asked.select("student_id", "school_year", F.lit(None).cast("double").alias("fail_risk"), "failed_next")
    key = ["student_id", "school_year"]
    learned = M.dealt_out(M.assemble(known, S.RECORD_FIELDS, label="failed_next", keep=key), key, sum(sizes.values()))
    model = M.estimator("forest", S.WARNING_FOREST, label="failed_next").fit(learned)
    scored = model.transform(M.assembler(S.RECORD_FIELDS).transform(asked)).select(*key, vector_to_array("probability")[1].alias("fail_risk"), "failed_next")
    tested = scored.where(F.col("school_year") == last - 1).withColumn("warned", (F.col("fail_risk") >= 0.5).cast("int"))
    out = job_dir(spark, "next_year_failure_warning", tables_dir)
    evaluation.confusion_metrics(tested, "failed_next", "warned").withColumn(
        "auc_score", F.lit(M.auc_from_scores(tested, "failed_next", "fail_risk")).cast("double")).write.mode("overwrite").parquet(f"{out}/metrics")
    return scored
