"""Near-duplicate embeddings against all pairs, odd vectors included."""

from __future__ import annotations

import numpy as np

from tabflow.llm import embedding_duplicates


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16))
    x[500:1000] = x[:500] + rng.normal(scale=0.25, size=(500, 16))
    x[1000:1200] = x[0]
    rows = [(i, v.astype(float).tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    df = spark.createDataFrame(rows + [(1500 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates.near_duplicates(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want, have = near.sum() - len(x), sum(n for n, _, _ in got.values())
    assert 0.97 * want <= have <= want
    assert all(got[i] == (0, i, True) for i in range(1500, 1507))
    assert all(got[i][:2] == got[0][:2] and not got[i][2] for i in range(1000, 1200))
    assert embedding_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(2)
    long, short = rng.normal(size=(900, 12)), rng.normal(size=(60, 5))
    long[600:] = long[:300] + rng.normal(scale=0.2, size=(300, 12))
    short[30:] = short[:30] * 3 + 0.01
    rows = [v.tolist() for v in (*long, *short)]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embedding_duplicates.near_duplicates(df, recall=1.0).collect()}
    for first, x in ((0, long), (900, short)):
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        want = (unit @ unit.T >= 0.9).sum(1) - 1
        assert want.sum() > 0 and np.mean([got[first + i] == n for i, n in enumerate(want)]) > 0.99


def test_pairs_at_the_very_limit_are_compared_in_double_precision(spark):
    # Two vectors just above and just below a cosine of 0.9 to the first one, closer than codes can tell; one of them repeats.
    angle = np.arccos(0.9)
    at = lambda a: [float(np.cos(a)), float(np.sin(a)), 0.0]
    rows = [(0, at(0)), (1, at(angle - 1e-9)), (2, at(-angle - 1e-9)), (3, at(angle - 1e-9))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in embedding_duplicates.near_duplicates(df).select("vec_id", "n_links", "component_id", "kept").collect())
    assert got == [(0, 2, 0, True), (1, 2, 0, False), (2, 0, 2, True), (3, 2, 0, False)]
