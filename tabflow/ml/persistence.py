"""Saving models, and a model that takes raw text rows.

The raw-row model is a ``PipelineModel`` of built-in stages: a ``SQLTransformer`` that
encodes, casts, labels the earlier marks, applies the keep-rules and drops rows with a
missing feature; a ``VectorAssembler``; and the fitted classifier. The cleaning is
rendered as SQL text from the codebook and rules, with identifiers and literals quoted,
so that saving and loading the pipeline needs nothing but Spark. The final mark is not
used, so unmarked rows can be scored.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import SparkSession

from tabflow import students as S
from tabflow.ml.models import assembler
from tabflow.session import path_exists

PREFIX = "_clean_"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def cleaning_statement(
    features: Sequence[str],
    codebook: Mapping[str, Sequence[str]] = S.CODEBOOK,
    labels: Sequence[str] = ("G1", "G2"),
    rules: Sequence[tuple[str, str, int]] = S.KEEP_RULES,
    threshold: int = S.PASS_MARK,
) -> str:
    """SQL over ``__THIS__`` adding the cleaned fields as ``_clean_<field>`` columns."""
    needed = list(dict.fromkeys(list(features) + [f for f, _, _ in rules]))

    def typed(f: str) -> str:
        if f in codebook:
            whens = " ".join(f"WHEN {_ident(f)} = {_literal(v)} THEN {i}" for i, v in enumerate(codebook[f]))
            return f"CASE {whens} ELSE CAST(NULL AS INT) END"
        return f"TRY_CAST({_ident(f)} AS INT)"

    exprs = []
    for f in needed:
        e = typed(f)
        if f in labels:
            e = f"CAST(({e}) >= {threshold} AS INT)"
        exprs.append(f"{e} AS {_ident(PREFIX + f)}")
    keep = " AND ".join(f"{_ident(PREFIX + f)} {op} {v}" for f, op, v in rules)
    complete = " AND ".join(f"{_ident(PREFIX + f)} IS NOT NULL" for f in features)
    return f"SELECT * FROM (SELECT *, {', '.join(exprs)} FROM __THIS__) WHERE {keep} AND {complete}"


def raw_row_model(classifier, features: Sequence[str]) -> PipelineModel:
    """Cleaning, assembly and an already fitted classifier as one pipeline model."""
    clean = SQLTransformer(statement=cleaning_statement(features))
    assemble = assembler([PREFIX + f for f in features], output=classifier.getFeaturesCol())
    return PipelineModel(stages=[clean, assemble, classifier])


def save_overwrite(model, path: str) -> None:
    model.write().overwrite().save(path)


def save_version(model, store: str) -> str:
    """Save ``model`` in a new folder below ``store``, next to the versions before it; returns the folder."""
    path = f"{store}/versions/{uuid.uuid4().hex}"
    model.write().save(path)
    return path


def promote(spark: SparkSession, store: str, version: str) -> None:
    """Make a saved version the current one of ``store``.

    The name of the current version is a file of its own, replaced in one step: whoever loads the
    model gets the old version or the new one, also after a stop half-way.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = lambda name: jvm.org.apache.hadoop.fs.Path(f"{store}/{name}")
    written = path(f"next-{uuid.uuid4().hex}")
    stream = written.getFileSystem(conf).create(written, True)
    stream.write(bytearray(version.rsplit("/", 1)[1].encode()))
    stream.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(written.getFileSystem(conf).getUri(), conf)
    files.rename(written, path("current"), replace)


def current_version(spark: SparkSession, store: str) -> str | None:
    """The folder of the current version of ``store``; None before the first promotion."""
    if not path_exists(spark, f"{store}/current"):
        return None
    return f"{store}/versions/{spark.read.text(f'{store}/current').first()[0]}"
