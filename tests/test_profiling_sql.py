"""Profiling jobs against their result SQL on the odd tables."""

from __future__ import annotations

import pytest

from tabflow.plans import profiling as P
from tests.oracle import assert_same, duck

CASES = [
    (P.table_shape, P.TABLE_SHAPE_SQL),
    (P.null_audit, P.NULL_AUDIT_SQL),
    (P.outlier_rule_counts, P.OUTLIER_RULE_COUNTS_SQL),
    (P.class_counts, P.CLASS_COUNTS_SQL),
    (P.summary_statistics, P.SUMMARY_STATISTICS_SQL),
    (P.column_modes, P.COLUMN_MODES_SQL),
    (P.box_plot_statistics, P.BOX_PLOT_STATISTICS_SQL),
    (P.grade_correlations, P.GRADE_CORRELATIONS_SQL),
    (P.correlation_matrix, P.CORRELATION_MATRIX_SQL),
    (P.strong_correlation_pairs, P.STRONG_CORRELATION_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_odd(spark, tables_odd, job, sql):
    assert_same(job(spark, tables_odd), sql, tables_odd)


def test_approx_quartiles_within_rank_tolerance(spark, tables_odd):
    """Each approximate quartile is a present value whose rank is within 1% of the exact rank."""
    got = {r["field"]: r for r in P.approx_box_plot_statistics(spark, tables_odd).collect()}
    exact = {r["field"]: r for r in P.box_plot_statistics(spark, tables_odd).collect()}
    assert set(got) == set(exact)
    from tabflow import students as S
    from tabflow.plans.sqltext import q, typed_cte
    for f in S.NUMERIC_FIELDS:
        vals = duck(f"WITH {typed_cte()} SELECT {q(f)} AS v FROM typed WHERE {q(f)} IS NOT NULL ORDER BY 1",
                    tables_odd)["v"].tolist()
        n = len(vals)
        assert got[f]["n"] == exact[f]["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = got[f][name]
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            target = p * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1
