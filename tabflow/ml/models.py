"""Feature vectors, classifiers and their holdout evaluation on MLlib.

Fitting is distributed by MLlib (tree aggregation of gradients, distributed tree
induction); the examples are assembled once, persisted, and shared by every candidate.
Metrics come from one aggregation of confusion counts per model over the test set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow import students as S
from tabflow.functions import confusion_sums, metric_columns
from tabflow.session import settings

FEATURES = "features"


def assembler(features: Sequence[str], output: str = FEATURES, handle_invalid: str = "error") -> VectorAssembler:
    """Ordered columns to one dense vector; codes act as numbers (no scaling, no one-hot)."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid=handle_invalid)


def assemble(df: DataFrame, features: Sequence[str], label: str = S.LABEL,
             keep: Sequence[str] = (), output: str = FEATURES) -> DataFrame:
    """Labelled examples: ``keep`` columns, the label and the feature vector."""
    out = assembler(features, output).transform(df)
    return out.select(*keep, F.col(label).cast("int").alias(label), F.col(output))


def params_text(params: Mapping[str, object]) -> str:
    return ",".join(f"{k}={v}" for k, v in params.items())


def estimator(model: str, params: Mapping[str, object], label: str = S.LABEL, features: str = FEATURES,
              seed: int = S.FOREST_SEED):
    """An MLlib estimator for a model family ('logistic', 'forest', 'svm') and its parameters."""
    if model == "logistic":
        return LogisticRegression(featuresCol=features, labelCol=label, family="binomial",
                                  maxIter=int(params["maxIter"]), threshold=float(params["threshold"]))
    if model == "forest":
        return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=int(params["numTrees"]),
                                      maxDepth=int(params["maxDepth"]),
                                      featureSubsetStrategy=str(params["subset"]), seed=seed)
    if model == "svm":
        return LinearSVC(featuresCol=features, labelCol=label, maxIter=int(params["maxIter"]),
                         regParam=float(params["regParam"]), aggregationDepth=int(params["depth"]),
                         threshold=float(params["threshold"]))
    raise ValueError(f"unknown model family {model!r}")


def fit_stored(estimator, examples: DataFrame, bytes_per_task: str = "16m"):
    """Fit on examples that are read from files, few files to a task.

    A fit holds what a task has read in memory, at many times the size of the files. Dealing
    the files out in small portions bounds that without a shuffle.
    """
    with settings(examples.sparkSession, {"spark.sql.files.maxPartitionBytes": bytes_per_task}):
        return estimator.fit(examples)


def holdout_row(model: Transformer, test: DataFrame, label: str, tags: Mapping[str, str],
                n_train: int, n_test: int) -> DataFrame:
    """One metrics row for a fitted model on the test set (label 1 positive)."""
    pred = model.transform(test)
    counts = pred.agg(*confusion_sums(label, "prediction"))
    return counts.select(
        *[F.lit(v).alias(k) for k, v in tags.items()],
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.lit(n_test).cast("bigint").alias("n_test"),
        "tp", "fp", "tn", "fn",
    ).withColumns(metric_columns())


def partitions_for(rows: int, each: int = 200_000) -> int:
    """Partitions for a training set: the number follows from the rows alone, so that a fit gives one model on any cluster.

    Up to four, an iterative fit needs no stage to combine its sums.
    """
    return max(4, -(-rows // each))


def dealt_out(examples: DataFrame, key: Sequence[str], rows: int) -> DataFrame:
    """Examples in partitions and an order that depend on nothing but themselves, as tree induction needs them."""
    return examples.repartition(partitions_for(rows), *key).sortWithinPartitions(*key)


class Holdout:
    """A persisted train/test pair of examples for one feature set.

    ``tagged`` holds every example once, as whole numbers with a ``split`` column ('train' or
    'test'). It is computed and cached once; the two sets are filters over the cache, and their
    vectors are made when read, since they take many times the room. ``rows``, about how
    many there are, decides how many partitions they are dealt out to by ``key``.
    """

    def __init__(self, tagged: DataFrame, features: Sequence[str], key: Sequence[str], rows: int, label: str = S.LABEL):
        self.label, self.rows = label, rows
        self.tagged = dealt_out(tagged.select(*key, "split", label, *features), key, rows).persist(StorageLevel.MEMORY_AND_DISK)
        counts = {r["split"]: r["count"] for r in self.tagged.groupBy("split").count().collect()}
        self.n_train, self.n_test = counts.get("train", 0), counts.get("test", 0)
        self.train, self.test = (
            assemble(self.tagged.where(F.col("split") == part), features, label, keep=[*key, "split"]) for part in ("train", "test"))

    def evaluate(self, feature_set: str, model: str, candidates: Sequence[Mapping[str, object]]) -> list[DataFrame]:
        """One metrics row for each of ``candidates``, parameters of one model family."""
        tags = [{"feature_set": feature_set, "model": model, "params": params_text(p)} for p in candidates]
        return [holdout_row(fitted, self.test, self.label, t, self.n_train, self.n_test) for fitted, t in zip(self.fit_all(model, candidates), tags)]

    def fit(self, model: str, params: Mapping[str, object]):
        return estimator(model, params, self.label).fit(self.train)

    def fit_all(self, model: str, candidates: Sequence[Mapping[str, object]]) -> list[Transformer]:
        """A fitted model for each of ``candidates``, which may differ in iterations and threshold only.

        The threshold plays no part in a fit. A fit that ends by itself, before its limit of
        iterations, is also what any other limit that it keeps to would give.
        """
        fits: list[tuple[int, int, Transformer]] = []
        out: dict[int, Transformer] = {}
        for i in sorted(range(len(candidates)), key=lambda i: -int(candidates[i].get("maxIter", 0))):
            params = candidates[i]
            limit = int(params.get("maxIter", 0))
            fitted = next((f for most, taken, f in fits if limit == most or taken < most and taken <= limit), None)
            if fitted is None:
                fitted = self.fit(model, params)
                fits.append((limit, iterations(fitted) if limit else 0, fitted))
            out[i] = fitted.copy({fitted.threshold: float(params["threshold"])}) if "threshold" in params else fitted
        return [out[i] for i in range(len(candidates))]

    def release(self) -> None:
        self.tagged.unpersist()


def iterations(fitted: Transformer) -> int:
    """How many iterations a fitted logistic regression or linear SVM took."""
    return (fitted.summary() if callable(fitted.summary) else fitted.summary).totalIterations


def fitted_together(candidates: Sequence[tuple[str, Mapping[str, object]]]) -> list[tuple[str, list[int]]]:
    """Model family and places of the candidates that differ in iterations and threshold only."""
    groups: dict[tuple, list[int]] = {}
    for i, (model, params) in enumerate(candidates):
        groups.setdefault((model, *((k, v) for k, v in params.items() if k not in ("maxIter", "threshold"))), []).append(i)
    return [(kind[0], places) for kind, places in groups.items()]


def class_one_score(pred: DataFrame) -> DataFrame:
    """Add ``score``: the model's raw score for class 1 (margin, or votes for forests)."""
    return pred.withColumn("score", vector_to_array("rawPrediction")[1])


def auc_from_scores(scored: DataFrame, label: str, score: str = "score") -> float | None:
    """Exact area under the ROC curve of ``score`` against a 0/1 label, ties sharing credit.

    Null without both classes.
    """
    rows = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score"))
    if rows.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(rows)
