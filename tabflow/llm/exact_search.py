"""The highest inner products of query vectors with all vectors, found exactly.

Nothing is indexed or left out. All scores of a query are counted in a histogram over the
whole table, its bin that holds the k-th highest score is cut into finer bins and counted
again, until the bin is a single value. Then only scores that reach that value leave the
tasks. Scores are never stored: each pass multiplies blocks of queries and candidates anew,
and a task sends at most k bins or k scores for each query of a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.common import stored

BINS = 1024
#: Vectors in a block: enough for work on whole matrices, few enough for a task's memory.
SMALLEST, LARGEST = 1_024, 65_536
#: Scores held at once.
TILE = 1 << 21


def digitised(vector: Column, scale: int = 64) -> Column:
    """``vector`` as whole numbers, floor(scale * x); null if it is null or holds null or non-finite components."""
    v = vector.cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(v, lambda x: F.floor(x * scale).cast("bigint")))


def _blocks(rows: DataFrame, count: int, size: int, job: str) -> DataFrame:
    """Rows (id, vector) packed about ``size`` to a row, by vector length; ``top`` is the largest component."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def packed(length: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*waiting.pop(length)))
            top = int(max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0)))))
            small = values.astype("<i2" if top < 2**15 else "<i8")
            return pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "vectors": [small.tobytes()], "length": [length], "top": [min(top, 2**63 - 1)]}, schema=pa.schema(
                [("ids", pa.binary()), ("vectors", pa.binary()), ("length", pa.int32()), ("top", pa.int64())]))

        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8"), batch.column(1)
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            values, ends = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)
            owner = np.repeat(lengths, lengths)
            for length in np.unique(lengths).tolist():
                waiting.setdefault(length, []).append((ids[lengths == length], values[owner == length]))
                if sum(len(x) for x, _ in waiting[length]) >= size:
                    yield packed(length)
        for length in list(waiting):
            yield packed(length)

    dealt = rows.repartition(max(1, -(-count // size)))
    packed = dealt.mapInArrow(pack, "ids binary, vectors binary, length int, top bigint")
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), job)


def _scores(pair) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scores of a pair of blocks in tiles: first query, scores, and whether a candidate is the query itself."""
    q_ids, ids = np.frombuffer(pair.q_ids, "<i8"), np.frombuffer(pair.ids, "<i8")
    whole = lambda data, n: np.frombuffer(data, f"<i{len(data) // (n * pair.length)}").reshape(n, -1) if pair.length else np.zeros((n, 0), "<i8")
    q, v = whole(pair.q_vectors, len(q_ids)), whole(pair.vectors, len(ids))
    # Floating-point products are faster, and exact as long as no sum can leave their whole numbers.
    bound = pair.q_top * pair.top * max(pair.length, 1)
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    q, v = q.astype(kind), v.astype(kind).T
    step = max(1, TILE // len(ids))
    for first in range(0, len(q), step):
        yield first, (q[first:first + step] @ v).astype(np.int32 if bound < 2**30 else np.int64), q_ids[first:first + step, None] == ids


def _histograms(k: int, shift: int, width: int):
    """Counts by bin of the ``width`` values from each query's low on: from the highest bin down until ``k`` scores are counted."""
    last = (width - 1) >> shift

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                for first, scores, own in _scores(pair):
                    n = len(scores)
                    bins = (scores - pair.lows[first:first + n, None].astype(scores.dtype)) >> shift
                    counted = (bins >= 0) & (bins <= last) & ~own
                    flat = (bins + np.arange(n)[:, None] * BINS)[counted]
                    counts = np.bincount(flat, minlength=n * BINS).reshape(n, BINS)
                    higher = np.cumsum(counts[:, ::-1], 1)[:, ::-1] - counts
                    row, at = np.nonzero((counts > 0) & (higher < k))
                    yield pd.DataFrame({"block": pair.q_block, "place": row + first, "bin": at, "n": counts[row, at]})

    return count


def _best(k: int):
    """The scores that reach each query's k-th highest; of equal ones the ``k`` smallest ids."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                q_ids, ids = np.frombuffer(pair.q_ids, "<i8"), np.frombuffer(pair.ids, "<i8")
                for first, scores, own in _scores(pair):
                    row, at = np.nonzero((scores >= pair.lows[first:first + len(scores), None].astype(scores.dtype)) & ~own)
                    found = pd.DataFrame({"query_id": q_ids[first + row], "id": ids[at], "score": scores[row, at].astype("int64")})
                    yield found.sort_values(["query_id", "score", "id"], ascending=[True, False, True]).groupby("query_id").head(k)

    return pick


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """query_id, rank (from 1), ``key`` and score of each query's ``k`` highest inner products.

    Both tables hold ``key`` and ``vector``, an array of whole numbers. Every row of ``vectors``
    but those with the query's own key is a candidate; fewer than ``k`` are all returned. Equal
    scores go by the smaller key. Null vectors and keys take no part, and vectors of different
    lengths are not compared. Of query rows with one key the smallest vector asks; candidate
    rows count as often as they occur. Products must stay below 2^61.
    """
    named = lambda df: df.select(F.col(key).alias("id"), F.col(vector).cast("array<bigint>").alias("vector")).where("id is not null and vector is not null")
    rows, asked = named(vectors), named(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    count, asking = rows.count(), asked.count()
    # A few blocks of candidates for each core.
    size = min(max(count // (4 * vectors.sparkSession.sparkContext.defaultParallelism), SMALLEST), LARGEST)
    candidates, queries = _blocks(rows, count, size, "candidates"), _blocks(asked, asking, size, "queries")
    most = candidates.agg(F.max("top"), F.max("length")).crossJoin(queries.agg(F.max("top"))).first()
    bound = min((most[0] or 0) * (most[2] or 0) * max(most[1] or 0, 1), 2**61 - 1) + 1

    # Every block of queries travels to every lane, which holds one or two blocks of candidates.
    lanes = -(-count // size)
    candidates = candidates.withColumn("lane", F.shiftright("block", 33)).repartition(max(1, lanes), "lane", "length")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(max(0, lanes - 1)).cast("bigint")))

    def pairs(known: DataFrame) -> DataFrame:
        lows = known.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "low"))).alias("l")).select("block", F.col("l.low").alias("lows"))
        told = queries.join(lows, "block").select(
            everywhere.alias("lane"), "length", F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("top").alias("q_top"), "lows")
        return told.join(candidates.drop("block"), ["lane", "length"])

    places = queries.select("block", F.explode(F.sequence(F.lit(0), (F.length("ids") / 8 - 1).cast("int"))).alias("place"))
    known = places.withColumns({"low": F.lit(-bound).cast("bigint"), "above": F.lit(0).cast("bigint")})
    width = 2 * bound + 1
    while width > 1:
        shift = max(0, (width - 1).bit_length() - (BINS.bit_length() - 1))
        counts = pairs(known).mapInPandas(_histograms(k, shift, width), "block bigint, place int, bin int, n bigint")
        down = Window.partitionBy("block", "place").orderBy(F.desc("bin"))
        summed = counts.groupBy("block", "place", "bin").agg(F.sum("n").alias("n")).withColumn("higher", F.sum("n").over(down) - F.col("n"))
        # The lowest bin that still has one of the k highest; with fewer than k scores, that of the lowest score.
        found = summed.join(known, ["block", "place"]).where(F.col("above") + F.col("higher") < k).groupBy("block", "place").agg(F.min_by(F.struct("bin", "higher"), "bin").alias("at"))
        known = stored(known.join(found, ["block", "place"], "left").select(
            "block", "place", (F.col("low") + F.coalesce("at.bin", F.lit(0)) * (1 << shift)).alias("low"), (F.col("above") + F.coalesce("at.higher", F.lit(0))).alias("above"),
        ), "selection")
        width = 1 << shift
    best = pairs(known).mapInPandas(_best(k), "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
