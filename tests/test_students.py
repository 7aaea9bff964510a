"""Jobs over students' histories: version spans, progress, links to similar students and factor tests."""

from __future__ import annotations

import tracemalloc
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow import students as S
from tabflow.operators import versions
from tabflow.operators.profile import chi_square_tail


def test_history_gives_back_the_latest_versions_of_any_moment(spark, tables_odd):
    records = spark.read.parquet(f"{tables_odd}/student_records.parquet")
    history = versions.version_history(records)
    for moment in (datetime(2018, 1, 1), datetime(2021, 8, 15, 12), datetime(2030, 1, 1)):
        past = versions.latest_version(records.where(F.col("received_at") <= F.lit(moment)))
        then = versions.as_of(history, moment).withColumnRenamed("valid_from", "received_at").select(*records.columns)
        assert then.count() == past.count() > 0
        assert then.exceptAll(past).count() == 0


def test_versions_received_together_were_never_current(spark):
    rows = [("s", 2020, datetime(2021, 1, 1), "a", 1), ("s", 2020, datetime(2021, 1, 1), "a", 2), ("s", 2020, datetime(2021, 1, 1), "a", 2)]
    df = spark.createDataFrame(rows, "student_id string, school_year int, received_at timestamp, source_file string, line_no int")
    got = {r.line_no: (r.valid_to, r.is_current) for r in versions.version_history(df).collect()}
    assert got == {1: (datetime(2021, 1, 1), False), 2: (None, True)}


def _near_enough(edges, points: dict[str, dict[str, list[float]]], k: int) -> float:
    """Checks each row's links and returns the share that lead to one of its ``k`` nearest."""
    good = total = 0
    for group, members in points.items():
        ids, x = list(members), np.array(list(members.values()), float)
        place = {i: n for n, i in enumerate(ids)}
        for n, i in enumerate(ids):
            links = edges.get((group, i), [])
            apart = np.sqrt(((x - x[n]) ** 2).sum(1))
            others = np.sort(np.delete(apart, n))
            assert len({to for to, _ in links}) == len(links) == min(k, len(others)) and i not in {to for to, _ in links}
            for to, distance in links:
                assert abs(distance - apart[place[to]]) < 1e-9
                good += distance <= others[min(k, len(others)) - 1] + 1e-9
                total += 1
    return good / max(total, 1)


def _edges(found) -> dict:
    edges: dict = {}
    for group, i, to, distance in found.collect():
        edges.setdefault((group, i), []).append((to, distance))
    return edges


def test_chi_square_tail_matches_known_values():
    # Quantiles of the chi-square distribution from published tables.
    for chi2, dof, tail in ((3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (11.344866730144373, 3, 0.01), (18.307038053275146, 10, 0.05), (124.34211340400407, 100, 0.05)):
        assert chi_square_tail(chi2, dof) == pytest.approx(tail, abs=1e-9)
    assert chi_square_tail(1e5, 7) == 0 and chi_square_tail(0, 4) == 1
