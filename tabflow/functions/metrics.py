"""Binary classification metrics from confusion counts.

All five metrics follow from four counts, so they are computed in one aggregation
pass instead of one evaluator pass each. Label 1 is positive. Precision and recall
describe label 0 (the failing class); the F1 score is weighted by class support, as
Spark's multiclass evaluator computes it; ``auc_hard`` is the ROC area of hard 0/1
predictions, which equals balanced accuracy. Every ratio with a zero denominator is
null, so one-class batches are safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_NAMES = ("accuracy", "precision_0", "recall_0", "f1", "auc_hard")
COUNT_NAMES = ("tp", "fp", "tn", "fn")


def confusion_sums(label: Column | str, prediction: Column | str) -> list[Column]:
    """Aggregate expressions for tp, fp, tn, fn (bigint) over rows with both non-null."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return [
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    ]


def _weighted_f1_term(weight: Column, hits: Column, misses: Column) -> Column:
    # weight * 2h / (2h + misses); a class of zero weight contributes 0.
    return F.when(weight == 0, F.lit(0.0)).otherwise(weight * F.try_divide(2 * hits, 2 * hits + misses))


def metric_columns(tp: str = "tp", fp: str = "fp", tn: str = "tn", fn: str = "fn") -> dict[str, Column]:
    """The five metrics as columns over existing count columns."""
    TP, FP, TN, FN = (F.col(c).cast("double") for c in (tp, fp, tn, fn))
    n = TP + FP + TN + FN
    f1 = F.try_divide(
        _weighted_f1_term(TN + FP, TN, FP + FN) + _weighted_f1_term(TP + FN, TP, FP + FN), n
    )
    return {
        "accuracy": F.try_divide(TP + TN, n),
        "precision_0": F.try_divide(TN, TN + FN),
        "recall_0": F.try_divide(TN, TN + FP),
        "f1": f1,
        "auc_hard": (F.try_divide(TP, TP + FN) + F.try_divide(TN, TN + FP)) / 2,
    }
