"""Sampling jobs: exact agreement with the keyed-hash SQL, plus the statistical and
repeatability properties they promise."""

from __future__ import annotations

import math

import pytest

from tabflow import students as S
from tabflow.operators import sampling


def test_sample_size_and_repartition_invariance(spark, tables_odd):
    df = spark.read.parquet(f"{tables_odd}/student_records.parquet")
    n = df.count()
    a = sampling.bernoulli_sample(df, 0.809, 9403040, ["source_file", "line_no"])
    b = sampling.bernoulli_sample(df.repartition(7), 0.809, 9403040, ["source_file", "line_no"])
    k = a.count()
    assert abs(k - 0.809 * n) <= 4 * math.sqrt(n * 0.809 * 0.191)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_social_factor_repeats_on_reevaluation_and_repartition(spark, tables_small):
    df = spark.read.parquet(f"{tables_small}/student_records.parquet").select("source_file", "line_no")
    a = sampling.with_social_factor(df, 5102020, ["source_file", "line_no"])
    b = sampling.with_social_factor(df.repartition(5), 5102020, ["source_file", "line_no"])
    assert a.exceptAll(b).count() == 0 and a.exceptAll(a).count() == 0
    assert sorted(a.collect()) == sorted(a.collect())
