"""Dataset manifest, conversation trie and exact search against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tabflow.llm import conversation_trie, exact_search, merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_manifest_equals_a_tree_built_by_hand(spark):
    # Made-up rows: groups of one row, of several levels, of none, and repeated rows; a column named like an output.
    rows = [(i, "big", f"text {i}", 1) for i in range(300)] + [(i, None, None, 2) for i in range(17)] + [(5, "é", "", 3), (None, "é", "x", 3)] + [(7, "same", "x", 4)] * 3
    df = spark.createDataFrame(rows, "id long, source string, text string, size int")
    found = merkle.manifest(df.withColumn("leaf", merkle.leaf(F.col("id"), F.col("text"))), "source", ["id"])
    got = found.withColumns({"folded": merkle.fold(F.col("leaf"), F.col("path")), "forged": merkle.fold(F.sha2("leaf", 256), F.col("path"))}).collect()
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, source, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups[source].append(digest(part(i) + part(text)))
    subroots = {g: root_of(groups[g]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))}
    root = root_of(list(subroots.values()))
    assert len(got) == len(rows) and {r.size for r in got} == {1, 2, 3, 4}
    assert all(r.subroot == subroots[r.source] and r.root == r.folded == root != r.forged for r in got)
    assert merkle.manifest(df.limit(0).withColumn("leaf", F.lit("")), "source", ["id"]).count() == 0


def test_trie_equals_brute_force(spark):
    # Made-up conversations: shared openings, copies, one inside another, one very long one twice, and null turns, roles and texts.
    long = [("user", f"line {i}") for i in range(120)]
    said = {1: [("user", "hi"), ("bot", "hello")], 2: [("user", "hi"), ("bot", "hello"), ("user", "bye")], 3: [("user", "hi"), ("bot", "hello")],
            4: [("user", "hi"), ("bot", "no")], 5: [(None, None)], 6: [("", "")], 9: long, 8: long, 7: [*long[:60], ("user", "é")], 10: []}
    rows = [(c, None if i == 0 else i, r, t, "x") for c, turns in said.items() for i, (r, t) in enumerate(turns)] + [(None, 1, "user", "lost", "x")]
    digests = conversation_trie.digested(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string"))
    got = {tuple(r) for r in conversation_trie.prefix_trie(digests, spark.createDataFrame([(c,) for c in said], "conv_id long")).collect()}
    clean = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in said.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in sorted(clean.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    below = lambda node: [n for n in members if n[:len(node)] == node]
    want = {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), sum(not children[b] for b in below(n)),
             sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below(n) if b), digest(",".join(str(c) for c in m if len(clean[c]) == len(n)))) for n, m in list(members.items())}
    assert got == want
    assert conversation_trie.prefix_trie(digests.limit(0)).count() == 0


def test_search_finds_the_highest_products(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1_500, 8))
    x[200:700] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1_500, None), (1_501, [float("nan")] * 8), (1_502, [None] * 8), (1_520, [1.0, 2.0]), (1_521, [3.0, 1.0]), (1_540, [])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", exact_search.digitised(F.col("v")).alias("vector"))
    got = defaultdict(list)
    for r in exact_search.highest_products(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(64 * x).astype(int)
    for i in range(0, 1_500, 20):
        scores = whole @ whole[i]
        order = [int(j) for j in np.lexsort((np.arange(len(x)), -scores)) if j != i][:20]
        assert got.pop(i) == [(j, int(scores[j])) for j in order]
    assert got == {1_520: [(1_521, 64 * 192 + 128 * 64)]}
    # Whole numbers too large for floating point stay exact.
    large = spark.createDataFrame([(0, [2**29, 1]), (1, [2**29, 1]), (2, [2**29, 2]), (3, [2**29, 3])], "vec_id long, vector array<long>")
    assert [r.score - 2**58 for r in exact_search.highest_products(large, large.where("vec_id = 0")).orderBy("rank").collect()] == [3, 2, 1]
    assert exact_search.highest_products(df.limit(0), df).count() == 0
