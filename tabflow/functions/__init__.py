"""Column expressions: native Spark expressions that stay inside whole-stage codegen."""

from tabflow.functions.codebook import encode, replace_words
from tabflow.functions.casting import to_int
from tabflow.functions.labels import pass_label
from tabflow.functions.rules import keep_condition, removed_condition, rule_condition, rule_name
from tabflow.functions.metrics import confusion_sums, metric_columns, METRIC_NAMES
from tabflow.functions.feedline import (
    strip_cr,
    split_fields,
    unquote_fields,
    is_header,
)

__all__ = [
    "encode", "replace_words", "to_int", "pass_label", "keep_condition",
    "removed_condition", "rule_condition", "rule_name",
    "confusion_sums", "metric_columns", "METRIC_NAMES", "strip_cr", "split_fields",
    "unquote_fields", "is_header",
]
