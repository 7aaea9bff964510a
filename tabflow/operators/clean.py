"""Cleaning operators: encode, cast, label, outlier rules and null handling.

Each operator is one ``withColumns`` or one ``where``: a single projection per step, so
the cleaned plan stays one scan and one codegen stage however many fields it touches.
Column names, codebook, rules and thresholds are arguments; the defaults are the
student-record preset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow import students as S
from tabflow.functions import encode, keep_condition, pass_label, replace_words, to_int


def replace_codebook_words(
    df: DataFrame, rules: Mapping[str, Sequence[tuple[str, str]]] = S.REPLACEMENT_RULES
) -> DataFrame:
    """Ordered, unanchored word replacement on each categorical field; stays text."""
    return df.withColumns({f: replace_words(F.col(f), r) for f, r in rules.items()})


def encode_categoricals(
    df: DataFrame, codebook: Mapping[str, Sequence[str]] = S.CODEBOOK, as_text: bool = False
) -> DataFrame:
    """Whole-value codebook lookup per categorical field; unknown values become null."""
    cols = {f: encode(F.col(f), values) for f, values in codebook.items()}
    if as_text:
        cols = {f: c.cast("string") for f, c in cols.items()}
    return df.withColumns(cols)


def cast_ints(df: DataFrame, fields: Sequence[str] = S.NUMERIC_FIELDS) -> DataFrame:
    """Text to int per field; text that is not an integer becomes null."""
    return df.withColumns({f: to_int(F.col(f)) for f in fields})


def typed(
    df: DataFrame,
    codebook: Mapping[str, Sequence[str]] = S.CODEBOOK,
    numeric: Sequence[str] = S.NUMERIC_FIELDS,
) -> DataFrame:
    """Every record field as an integer: categorical fields encoded, numeric ones cast.

    Other columns pass unchanged and keep their position.
    """
    cols = {f: encode(F.col(f), values) for f, values in codebook.items()}
    cols.update({f: to_int(F.col(f)) for f in numeric})
    return df.withColumns(cols)


def label_marks(
    df: DataFrame, fields: Sequence[str] = S.MARK_FIELDS, threshold: int = S.PASS_MARK
) -> DataFrame:
    """Replace each mark by its pass label (1 at or above the threshold), in place."""
    return df.withColumns({f: pass_label(F.col(f), threshold) for f in fields})


def remove_outliers(df: DataFrame, rules: Sequence[tuple[str, str, int]] = S.KEEP_RULES) -> DataFrame:
    """Keep rows where every keep-rule holds; a null in a rule field drops the row."""
    return df.where(keep_condition(rules))


def keep_binary(df: DataFrame, field: str = "G1") -> DataFrame:
    """Keep rows whose label is a valid 0 or 1; other values and nulls are dropped."""
    return df.where(F.col(field).isin(0, 1))


def drop_incomplete(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``fields``."""
    return df.dropna(how="any", subset=list(fields))


def null_count(fields: Sequence[str]):
    """Number of nulls among ``fields`` in a row, as an int column."""
    return sum((F.col(f).isNull().cast("int") for f in fields), F.lit(0)).cast("int")


def any_null(fields: Sequence[str]):
    cond = None
    for f in fields:
        cond = F.col(f).isNull() if cond is None else cond | F.col(f).isNull()
    return cond


def cleaned_examples(
    df: DataFrame,
    features: Sequence[str],
    label: str = S.LABEL,
    rules: Sequence[tuple[str, str, int]] = S.KEEP_RULES,
    require_label: bool = True,
) -> DataFrame:
    """The shared cleaning of the learned jobs, batch or stream.

    Typed rows, marks labelled, outliers removed, and rows with a null among the used
    fields dropped. With ``require_label=False`` rows without a label stay, so that
    unmarked rows can be scored.
    """
    out = remove_outliers(label_marks(typed(df)), rules)
    used = list(features) + ([label] if require_label else [])
    return drop_incomplete(out, used)
