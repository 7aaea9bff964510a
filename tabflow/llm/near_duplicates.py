"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its word shingles. In a SuperMinHash signature each shingle takes
its ranks from one random permutation of the slots, so a slot's value is the least rank
any shingle has there, with lower variance than independent hashes. Ranks rise from round to
round: once every slot holds less than the next round could give, the rest is skipped,
which for most texts is after two or three rounds.

Documents that share a band of their signature are candidates. In each band's bucket all
are compared, on their full sets, with one hub: the member that shares most buckets with
others. What the hub does not decide is settled by the triangle inequality of the Jaccard
distance: two members can only be alike if their distances from the hub are close. Of the
pairs this leaves, those whose smallest shingle hashes rule a link out are dropped inside
the join, and the rest is compared on full sets too. So a large group of copies costs one
comparison for each member, and no link is lost. At similarity 0.75 two documents share no
band in 5 cases of a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import mix, stored
from tabflow.llm.components import components, with_component

BANDS, ROWS = 32, 4
#: Hashes by which leftover pairs are judged before their full sets are.
LEAST = 512
#: Words remembered by a task, and shingles signed at a time.
REMEMBERED, AT_A_TIME = 500_000, 200_000
STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def shingles(text: str | None, hashes: WordHashes, width: int = 5) -> np.ndarray:
    """Hashes of the distinct ``width``-word shingles of a text, sorted.

    Words are parted by ASCII white space; A-Z count as a-z. Fewer words than ``width``
    make one shingle; no words, none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(hashes) > REMEMBERED:
        hashes.clear()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(h))
    with np.errstate(over="ignore"):
        joined = np.full(len(h) - width + 1, width, np.uint64)
        for i in range(width):
            joined = mix(joined * STEP + h[i : len(h) - width + 1 + i])
    return np.unique(joined)


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """SuperMinHash signatures (``sets`` x ``slots``) of sets given as elements with their owners."""
    least = np.full(sets * slots, np.inf)
    order = None
    for step in range(slots):
        with np.errstate(over="ignore"):
            x = mix(elements + np.uint64(step + 1) * STEP)
        swap = step + (x & np.uint64(0xFFFFFF)).astype(np.int64) % (slots - step)
        if order is None:  # the permutations are still in order
            at = swap
        else:
            row = np.arange(len(elements))
            at = order[row, swap].astype(np.int64)
            order[row, swap] = order[:, step]
        np.minimum.at(least, owner * slots + at, step + (x >> np.uint64(24)) / 2.0**40)
        unsettled = least.reshape(sets, slots).max(1) > step + 1
        go_on = unsettled[owner]
        if not go_on.any():
            break
        elements, owner = elements[go_on], owner[go_on]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(elements), 1))
            order[np.arange(len(elements)), swap[go_on]] = 0
        else:
            order = order[go_on]
    return least.reshape(sets, slots)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One integer for each band of each signature; equal bands give equal integers."""
    sets, slots = signature.shape
    parts = np.ascontiguousarray(signature).view(np.uint64).reshape(sets, bands, slots // bands)
    with np.errstate(over="ignore"):
        key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * STEP, (sets, bands))
        for i in range(parts.shape[2]):
            key = mix(key * STEP + parts[:, :, i])
    return key.view(np.int64)


def sketch(text: Column, width: int = 5, bands: int = BANDS, rows: int = ROWS) -> Column:
    """n_shingles and band keys of each whole text."""

    @F.pandas_udf("n_shingles long, bands array<long>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            sizes, keys, held = [], [], []

            def sign() -> None:
                n = [len(x) for x in held]
                full = signatures(np.concatenate(held), np.repeat(np.arange(len(held)), n), len(held), bands * rows)
                keys.extend(k if size else None for k, size in zip(band_keys(full, bands), n))
                held.clear()

            for t in texts:
                held.append(shingles(t, hashes, width))
                sizes.append(len(held[-1]))
                if sum(sizes[-len(held):]) > AT_A_TIME:
                    sign()
            if held:
                sign()
            yield pd.DataFrame({"n_shingles": sizes, "bands": pd.Series(keys, dtype=object)})

    return signed(text)


def least_hashes(text: Column, width: int = 5) -> Column:
    """The ``LEAST`` smallest shingle hashes of each text, cut to 32 bits; all of a shorter text's."""

    @F.pandas_udf("array<int>")
    def least(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            yield pd.Series([(shingles(t, hashes, width)[:LEAST] & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32) for t in texts], dtype=object)

    return least(text)


def compare(pairs: DataFrame, texts: DataFrame, width: int = 5) -> DataFrame:
    """a, b, shared, total: sizes of intersection and union of the full shingle sets of each pair."""

    @F.pandas_udf("shared long, total long")
    def overlap(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        hashes, known, size = WordHashes(), {}, 0

        def of(text: str) -> np.ndarray:
            nonlocal size
            if (found := known.get(text)) is None:
                if size > 10 * AT_A_TIME:
                    known.clear()
                    size = 0
                known[text] = found = shingles(text, hashes, width)
                size += len(found)
            return found

        for left, right in batches:
            rows = []
            for a, b in zip(map(of, left), map(of, right)):
                both = np.sort(np.concatenate((a, b)))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                rows.append((shared, len(both) - shared))
            yield pd.DataFrame(rows, columns=["shared", "total"])

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", overlap("text_a", "text_b").alias("o"))
    return both.select("a", "b", "o.shared", "o.total")


def text_id(text: Column) -> Column:
    """A 64-bit hash by which equal texts are known; null for null texts and those of spaces only."""
    return F.when(F.length(F.trim(text)) > 0, F.xxhash64(text))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """``key``, n_shingles, text_id, group_id, component_id and kept for every row of ``df``.

    Documents whose shingle sets have a Jaccard similarity of ``percent`` or more are
    linked; component_id is the smallest key in reach. Null, empty and blank texts have no
    shingles and link with nothing. Equal texts are taken as one document throughout (by a
    64-bit hash), so their number costs nothing. group_id tells components apart even where
    keys repeat; it is null for texts without shingles.
    """
    node = text_id(F.col(text))
    signed = stored(df.select(F.col(key), node.alias("node"), sketch(F.col(text), width).alias("s")).select(key, "node", "s.*"), "signatures")
    nodes = signed.where("n_shingles > 0").select("node", "bands").dropDuplicates(["node"])
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(buckets.join(crowded, "bucket"), "buckets")
    popularity = members.groupBy("node").agg(F.sum("members").alias("popularity"))
    hubs = members.join(popularity, "node").groupBy("bucket").agg(F.max(F.struct("popularity", "node")).alias("hub")).select("bucket", F.col("hub.node").alias("hub"))
    hubbed = stored(members.select("bucket", "node").join(hubs, "bucket"), "hubs")

    wanted = members.select("node").distinct()
    texts = df.select(node.alias("node"), F.col(text).alias("text")).join(wanted, "node").groupBy("node").agg(F.first("text").alias("text"))
    texts = stored(texts, "candidates")
    to_hub = stored(compare(hubbed.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), texts, width), "compared")
    alike = F.col("shared") * 100 >= F.col("total") * percent
    links = to_hub.where(alike).select("a", "b")
    roots = stored(components(links), "roots")

    # Members that a hub did not gather may still be alike among themselves or with its own.
    placed = stored(hubbed.join(to_hub.withColumnsRenamed({"a": "node", "b": "hub"}), ["node", "hub"]).join(roots, "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("root"), (1 - F.col("shared") / F.col("total")).alias("far"), alike.alias("gathered")
    ), "placed")
    open_members = placed.join(placed.where(~F.col("gathered")).select("bucket").distinct(), "bucket")
    marks = texts.join(open_members.select("node").distinct(), "node").select("node", least_hashes(F.col("text"), width).alias("least"))
    marked = stored(open_members.join(marks, "node").join(signed.select("node", F.col("n_shingles").alias("n")).distinct(), "node"), "open")
    others = marked.where(~F.col("gathered")).select("bucket", *[F.col(c).alias(f"{c}_b") for c in ("node", "root", "far", "n", "least")])
    reach = 1 - percent / 100 + 1e-9
    common = F.size(F.array_intersect("least", "least_b"))
    larger = F.greatest("n", "n_b")
    # Short sets are compared whole. Of the smallest hashes of larger ones, linked sets share
    # ``percent`` or more on average; fewer than this come up once in ten million pairs.
    enough = int(LEAST * percent / 100 - 5.6 * (LEAST * percent / 100 * (1 - percent / 100)) ** 0.5)
    rest = marked.join(others, "bucket").where(
        (F.col("root") != F.col("root_b")) & (F.col("gathered") | (F.col("node") < F.col("node_b")))
        & (F.abs(F.col("far") - F.col("far_b")) <= reach) & (F.least("n", "n_b") * 100 >= larger * percent)
        & F.when(larger <= LEAST, common * (100 + percent) >= (F.col("n") + F.col("n_b")) * percent).otherwise(common >= enough)
    ).select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct()
    late = stored(compare(rest, texts, width).where(alike).select("a", "b"), "late_links")
    if not late.isEmpty():
        roots = components(roots.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")).union(late))
    rows = signed.select(F.col(key), "n_shingles", F.col("node").alias("text_id"), F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    return with_component(rows, "node", key, roots).drop("node")


def one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``df`` that hold one document of each component: the one with the smallest key.

    Documents without a key stay if no other of their component has one. Where several texts
    of a component share the smallest key, the one with the smallest hash stays. Texts
    without shingles all stay. Rows with equal key and text are one document.
    """
    row = lambda text_id: F.xxhash64(F.col(key), text_id)
    kept = near_duplicates(df, key, text, width, percent).where("kept")
    chosen = kept.groupBy(F.coalesce("group_id", row(F.col("text_id"))).alias("group")).agg(F.min(key).alias(key), F.min("text_id").alias("text_id"))
    rows = df.withColumn("_row", row(text_id(F.col(text))))
    return rows.join(chosen.select(row(F.col("text_id")).alias("_row")), "_row", "left_semi").dropDuplicates(["_row"]).select(*df.columns)
