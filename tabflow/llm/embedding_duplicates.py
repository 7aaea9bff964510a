"""Near-duplicate embeddings through an inverted multi-index.

Each half of a unit vector is assigned to the nearest entry of that half's own codebook;
the two codebooks span a grid of cells. A query visits cells from the nearest on, in the
order of the summed distances of their two halves (the multi-sequence algorithm), until the
target recall: the number of cells is measured on vectors turned by exactly the angle that
still counts as a link. Vectors of different lengths have indexes of their own.

Vectors travel to the cells as 16-bit codes, whose products lie within a known distance of the
true cosines. Only pairs that this distance leaves open are looked up again and compared in
double precision. Cells are packed into blocks of bounded size before they meet their queries,
so a crowded cell becomes many small comparisons. Tasks send on counts and a spanning tree of
each block's links, never all its pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import bounded_sample, stored
from tabflow.llm.components import components, with_component

#: Vectors in a cell on average, and in a block at most (on average, for hashed blocks).
CELL, BLOCK = 512, 1024
#: A component of a unit vector, -1 to 1, as a 16-bit code.
CODED = 32767


@dataclass
class MultiIndex:
    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = unit.shape[1] // 2
        return _squared(unit[:, :half], self.first), _squared(unit[:, half:], self.second)

    def cell(self, unit: np.ndarray) -> np.ndarray:
        a, b = self.distances(unit)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def traverse(self, a: np.ndarray, b: np.ndarray, visits: int) -> list[int]:
        """The ``visits`` nearest cells for one query, from its distances to both codebooks."""
        by_a, by_b = a.argsort(kind="stable"), b.argsort(kind="stable")
        heap, seen, out = [(a[by_a[0]] + b[by_b[0]], 0, 0)], {(0, 0)}, []
        while heap and len(out) < visits:
            _, i, j = heapq.heappop(heap)
            out.append(int(by_a[i]) * len(b) + int(by_b[j]))
            for i2, j2 in ((i + 1, j), (i, j + 1)):
                if i2 < len(a) and j2 < len(b) and (i2, j2) not in seen:
                    seen.add((i2, j2))
                    heapq.heappush(heap, (a[by_a[i2]] + b[by_b[j2]], i2, j2))
        return out


def _squared(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ codes.T + (codes**2).sum(1)


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    codes = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(rounds):
        own = _squared(x, codes).argmin(1)
        n = np.bincount(own, minlength=len(codes))
        sums = np.zeros_like(codes)
        np.add.at(sums, own, x)
        codes = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], codes)
    return codes


def train_index(sample: np.ndarray, vectors: int, cosine: float, recall: float, seed: int = 5) -> MultiIndex:
    """Codebooks for about ``vectors`` vectors, and how many cells reach ``recall`` at ``cosine``."""
    rng = np.random.default_rng(seed)
    codes = max(1, round((vectors / CELL) ** 0.5))
    half = sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :half], codes, rng), _codebook(sample[:, half:], codes, rng))
    x = sample[rng.choice(len(sample), min(1000, len(sample)), replace=False)]
    away = rng.normal(size=x.shape)
    away -= (away * x).sum(1, keepdims=True) * x
    turned = cosine * x + (1 - cosine**2) ** 0.5 * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    home = index.cell(turned)
    a, b = index.distances(x)
    own = a[np.arange(len(x)), home // len(index.second)] + b[np.arange(len(x)), home % len(index.second)]
    # Cells nearer than the own one, counted per row of the grid without spanning the grid.
    ranks = [np.searchsorted(np.sort(q), o - 1e-12 - p).sum() + 1 for p, q, o in zip(a, b, own)]
    index.visits = int(np.quantile(ranks, recall, method="higher"))
    return index


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to length 1."""
    x = np.array(vectors.tolist(), float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links(queries: _Block, block: _Block, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
    """What two blocks tell of each other's vectors, as columns id, near, n and whether they are sure.

    Rows that are sure say, per vector, how many vectors it links with and the smallest in
    reach of it here. The others are pairs (id, near) too close to ``cosine`` for their codes.
    """
    q_ids, v_ids = np.frombuffer(queries.ids, "<i8"), np.frombuffer(block.ids, "<i8")
    q, v = (np.frombuffer(x.codes, "<i2").reshape(len(i), -1).astype(float) for x, i in ((queries, q_ids), (block, v_ids)))
    # Products of codes are whole numbers, so a pair has the same one wherever it is met.
    product, other = q @ v.T, q_ids[:, None] != v_ids
    limit, error = cosine * CODED**2, 1.001 * CODED * (q.shape[1] ** 0.5 + 1)
    near = (product >= limit - error) & other
    if not near.any():
        return
    unsure = near & (product <= limit + error)
    if unsure.any():
        open_q, open_v = np.nonzero(unsure)
        yield q_ids[open_q], v_ids[open_v], np.zeros(len(open_q), int), False
        near &= ~unsure
    rows, cols = near.any(1), near.any(0)
    if not rows.any():
        return
    near, q_ids, v_ids = near[np.ix_(rows, cols)], q_ids[rows], v_ids[cols]
    # A pair whose ends visit each other's cells is met twice: each end then counts its own visit.
    q_cell = np.frombuffer(queries.cells, "<i4")[rows]
    v_visits = np.frombuffer(block.visits, "<i4").reshape(len(cols), -1)[cols]
    back = (v_visits[None, :, :] == q_cell[:, None, None]).any(2)
    q_n, v_n = near @ np.frombuffer(block.copies, "<i8")[cols], (near & ~back).T @ np.frombuffer(queries.copies, "<i8")[rows]
    top = np.iinfo(np.int64).max
    q_low, v_low = q_ids.copy(), v_ids.copy()
    while True:
        q_next = np.minimum(q_low, np.where(near, v_low, top).min(1))
        v_next = np.minimum(v_low, np.where(near, q_next[:, None], top).min(0))
        if (q_next == q_low).all() and (v_next == v_low).all():
            break
        q_low, v_low = q_next, v_next
    yield q_ids, q_low, q_n, True
    yield v_ids, v_low, v_n, True


def _confirmed(pairs: DataFrame, distinct: DataFrame, cosine: float) -> DataFrame:
    """id, near and n, once for each end, of the pairs whose cosine is at least ``cosine`` in double precision."""

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([float((unit_vectors(pd.Series([x])) * unit_vectors(pd.Series([y]))).sum()) >= cosine for x, y in zip(a, b)], dtype=bool)

    each = pairs.select(F.least("id", "near").alias("a"), F.greatest("id", "near").alias("b")).distinct()
    ends = [distinct.select(F.col("node").alias(x), F.col("copies").alias(f"{x}_copies"), F.col("v").alias(f"{x}_v")) for x in "ab"]
    found = each.join(ends[0], "a").join(ends[1], "b").where(linked("a_v", "b_v"))
    return found.select(F.inline(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("near"), F.col("b_copies").alias("n")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("near"), F.col("a_copies").alias("n")))))


def train_indexes(distinct: DataFrame, cosine: float, recall: float, max_sample: int) -> dict[int, tuple[int, MultiIndex]]:
    """For each length of vector: the number of its first cell, and its index.

    Lengths with few vectors have one cell. The others learn from at most ``max_sample`` vectors.
    """

    @F.pandas_udf("binary")
    def narrow(vectors: pd.Series) -> pd.Series:
        return pd.Series([unit_vectors(pd.Series([v])).astype("<f4").tobytes() for v in vectors], dtype=object)

    indexes, first = {}, 0
    for width, vectors in sorted(distinct.groupBy(F.size("v")).count().collect()):
        if vectors <= CELL:
            index = MultiIndex(np.zeros((1, width // 2)), np.zeros((1, width - width // 2)))
        else:
            chosen = bounded_sample(distinct.where(F.size("v") == width), max_sample, "node", of=vectors)
            rows = chosen.select(narrow("v").alias("x")).collect()
            index = train_index(np.array([np.frombuffer(r.x, "<f4") for r in rows], float), vectors, cosine, recall)
        indexes[width] = first, index
        first += len(index.first) * len(index.second)
    return indexes


def near_duplicates(df: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, recall: float = 0.97, max_sample: int = 20_000) -> DataFrame:
    """``key``, n_links, component_id and kept for every row of ``df``.

    Vectors with a cosine of at least ``cosine`` are linked, ``recall`` of the links at that
    very angle being found by each end; component_id is the smallest key in reach. Vectors
    that are null, empty or zero, or hold null or non-finite components, link with nothing;
    the others link with vectors of their own length. Equal vectors are compared once and
    counted as often as they occur.
    """
    v = F.col(vector).cast("array<double>")
    sound = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = df.select(F.col(key), F.when(sound, F.xxhash64(v)).alias("node"), v.alias("v"))
    distinct = stored(rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("v").alias("v")), "vectors")
    indexes = train_indexes(distinct, cosine, recall, max_sample)
    if not indexes:
        return df.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"), F.lit(True).alias("kept"))

    @F.pandas_udf("cell int, visits array<int>, codes binary")
    def assigned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            widths, out = batch.map(len).to_numpy(), [None] * len(batch)
            for width in np.unique(widths):
                at, (first, index) = np.flatnonzero(widths == width), indexes[width]
                x = unit_vectors(batch.iloc[at])
                a, b = index.distances(x)
                for i, cell, p, q, codes in zip(at, index.cell(x), a, b, np.rint(x * CODED).astype("<i2")):
                    out[i] = first + int(cell), [first + c for c in index.traverse(p, q, index.visits)], codes.tobytes()
            yield pd.DataFrame(out, columns=["cell", "visits", "codes"])

    def packed(_, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{
            "cell": rows["cell"].iloc[0], "block": rows["block"].iloc[0], "ids": rows["node"].to_numpy("<i8").tobytes(), "copies": rows["copies"].to_numpy("<i8").tobytes(),
            "cells": rows["cell"].to_numpy("<i4").tobytes(), "visits": np.array(rows["visits"].tolist(), "<i4").tobytes(), "codes": b"".join(rows["codes"]),
        }])

    placed = stored(distinct.select("node", "copies", assigned("v").alias("p")).select("node", "copies", "p.*"), "cells")
    crowds = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    salted = placed.join(crowds, "cell").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    blocks = stored(salted.groupBy("cell", "block").applyInPandas(packed, "cell int, block int, ids binary, copies binary, cells binary, visits binary, codes binary"), "blocks")

    # The queries of a block that visit a cell travel to it together, as one row.
    def visitors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                ids, copies, cells = np.frombuffer(b.ids, "<i8"), np.frombuffer(b.copies, "<i8"), np.frombuffer(b.cells, "<i4")
                visits, x = np.frombuffer(b.visits, "<i4").reshape(len(ids), -1), np.frombuffer(b.codes, "<i2").reshape(len(ids), -1)
                out = []
                for cell in np.unique(visits):
                    own = (visits == cell).any(1)
                    out.append((int(cell), ids[own].tobytes(), copies[own].tobytes(), cells[own].tobytes(), x[own].tobytes()))
                yield pd.DataFrame(out, columns=["cell", "q_ids", "q_copies", "q_cells", "q_codes"])

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [part for r in batch.itertuples(index=False) for part in _links(
                _Block(r.q_ids, r.q_copies, r.q_cells, r.q_codes), _Block(r.ids, r.copies, b"", r.codes, r.visits), cosine)]
            if found:
                ids, near, n, sure = zip(*found)
                yield pd.DataFrame({"id": np.concatenate(ids), "near": np.concatenate(near), "n": np.concatenate(n), "sure": np.repeat(sure, list(map(len, ids)))})

    queries = blocks.mapInPandas(visitors, "cell int, q_ids binary, q_copies binary, q_cells binary, q_codes binary")
    met = stored(queries.join(blocks, "cell").drop("cells").mapInPandas(compared, "id long, near long, n long, sure boolean"), "links")
    links = stored(met.where("sure").drop("sure").union(_confirmed(met.where("not sure"), distinct, cosine)), "confirmed_links")
    counts = links.groupBy(F.col("id").alias("c_node")).agg(F.sum("n").alias("n"))
    roots = components(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    per_node = distinct.select("node", "copies").join(counts, F.col("node") == F.col("c_node"), "left").select(
        F.col("node").alias("d_node"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("links"))
    counted = rows.drop("v").join(per_node, F.col("node") == F.col("d_node"), "left").select(
        key, F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.col("d_node").alias("node"))
    return with_component(counted, "node", key, roots).drop("node", "group_id")


@dataclass
class _Block:
    """Vectors that were packed together: their ids, copies, cells, codes and the cells they visit."""

    ids: bytes
    copies: bytes
    cells: bytes
    codes: bytes
    visits: bytes = b""
