"""Token ids in keyed binary shards.

A store is a Parquet table, so that any storage Spark writes to will do; each row is a
shard: the raw ids of consecutive documents (little-endian unsigned 32-bit integers) and a
minimal perfect hash index. The index maps a document key to its slot with one
multiplication and one table look-up, whatever the shard's size; the slot's fingerprint
tells a stored key from an unknown one, and its offset leads to the ids.

Shards ascend with the key: ``first_key`` and ``last_key`` let Spark skip row groups when
one key is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.llm.common import IDS
from tabflow.operators.ordering import default_buckets, with_range_bucket

SHARD = (
    "bucket int, part int, first_key bigint, last_key bigint, n_tokens bigint, keys array<bigint>, "
    "offsets binary, seeds binary, slots binary, payload binary"
)
SLOT = np.dtype([("fingerprint", "<u4"), ("document", "<u4"), ("copies", "<u4")])
#: Keys that share a displacement seed, on average.
GROUP = 2


def key_hash(key: int | None) -> tuple[int, int, int]:
    """Group hash, slot hash and fingerprint of a key (null is a key too)."""
    h = xxhash.xxh3_128_intdigest(str(key).encode())
    return h & 0xFFFFFFFF, h >> 32 & 0xFFFFFFFFFFFF, h >> 96


def slot_of(h: int, seed: int, n: int) -> int:
    """A seed below zero names the slot itself."""
    return -seed - 1 if seed < 0 else (h * (2 * seed + 1) >> 20) % n


def build_index(keys: list[int | None]) -> tuple[np.ndarray, np.ndarray]:
    """Seeds and slots of a minimal perfect hash over ``keys``, which are sorted.

    Groups of keys are placed from the largest down: each gets the first seed that sends
    its keys to free slots; a lone key takes the next free slot. Equal keys share a slot.
    """
    first: dict[int | None, list[int]] = {}
    for document, key in enumerate(keys):
        first.setdefault(key, [document, 0])[1] += 1
    n = len(first)
    seeds = np.zeros(max(1, -(-n // GROUP)), "<i4")
    slots = np.zeros(n, SLOT)
    groups: dict[int, list] = {}
    for key, (document, copies) in first.items():
        g, h, mark = key_hash(key)
        groups.setdefault(g % len(seeds), []).append((h, (mark, document, copies)))
    free = np.ones(n, bool)
    lone = []
    for g, members in sorted(groups.items(), key=lambda x: -len(x[1])):
        if len(members) == 1:
            lone.append((g, members[0][1]))
            continue
        seed = 0
        while True:
            at = [slot_of(h, seed, n) for h, _ in members]
            if len(set(at)) == len(at) and free[at].all():
                break
            seed += 1
        seeds[g] = seed
        for slot, (_, entry) in zip(at, members):
            slots[slot], free[slot] = entry, False
    for slot, (g, entry) in zip(np.flatnonzero(free), lone):
        seeds[g], slots[slot] = -int(slot) - 1, entry
    return seeds, slots


def locate(seeds: bytes, slots: bytes, offsets: bytes, key: int | None) -> list[tuple[int, int]]:
    """First id and number of ids of each document stored under ``key`` in a shard, in constant time."""
    seed, slot = np.frombuffer(seeds, "<i4"), np.frombuffer(slots, SLOT)
    if not len(slot):
        return []
    g, h, mark = key_hash(key)
    fingerprint, document, copies = slot[slot_of(h, int(seed[g % len(seed)]), len(slot))].item()
    if fingerprint != mark:
        return []
    ends = np.frombuffer(offsets, "<i8")[document : document + copies + 1].tolist()
    return [(a, b - a) for a, b in zip(ends[:-1], ends[1:])]


def look_up(shard, key: int | None) -> list[np.ndarray]:
    """The ids of each document stored under ``key`` in a shard row."""
    ids = np.frombuffer(shard.payload, IDS)
    return [ids[a : a + n] for a, n in locate(shard.seeds, shard.slots, shard.offsets, key)]


def write_store(df: DataFrame, path: str, key: str, ids: Column, shard_tokens: int = 100_000, keys: DataFrame | None = None) -> None:
    """Write packed ``ids`` of every row to ``path``, in ascending order of the integer ``key``.

    A shard ends once it holds ``shard_tokens`` ids. Rows with a null key come first; rows
    with equal keys stay together unless a shard ends between them. ``keys``: a cheap frame
    with the same keys, from which their ranges are taken.
    """
    source = keys if keys is not None else df
    n = default_buckets(df)
    # Ids are made before the shuffle, in the tasks that read the texts.
    rows = with_range_bucket(df.select(F.col(key).cast("bigint").alias("key"), ids.alias("ids")), F.col("key"), n, "bucket", source.select(F.col(key).alias("key")))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, part, held, size = None, 0, [], 0

        def shard() -> pd.DataFrame:
            names = [k for k, _ in held]
            seeds, slots = build_index(names)
            offsets = np.cumsum([0, *(len(x) // IDS.itemsize for _, x in held)], dtype="<i8")
            known = [k for k in names if k is not None]
            return pd.DataFrame([{
                "bucket": bucket, "part": part, "first_key": min(known, default=None), "last_key": max(known, default=None),
                "n_tokens": int(offsets[-1]), "keys": names, "offsets": offsets.tobytes(),
                "seeds": seeds.tobytes(), "slots": slots.tobytes(), "payload": b"".join(x for _, x in held),
            }]).astype({"first_key": "Int64", "last_key": "Int64"})

        for batch in batches:
            for b, k, x in zip(batch["bucket"].tolist(), batch["key"].astype(object).tolist(), batch["ids"]):
                if held and (b != bucket or size >= shard_tokens * IDS.itemsize):
                    yield shard()
                    part, held, size = (part + 1 if b == bucket else 0), [], 0
                elif b != bucket:
                    part = 0
                bucket = b
                held.append((None if pd.isna(k) else int(k), x or b""))
                size += len(held[-1][1])
        if held:
            yield shard()

    rows.repartition("bucket").sortWithinPartitions("bucket", F.col("key").asc_nulls_first(), F.xxhash64("ids")).mapInPandas(
        shards, SHARD
    ).write.option("parquet.block.size", 16 << 20).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """key, start, n_tokens, ids_crc32 of every stored document, each found by its key.

    ``start`` counts the ids of all documents before it. Totals are summed within each
    bucket of shards and over the buckets, so no task sees them all.
    """
    shards = spark.read.schema(SHARD).parquet(path)

    @F.pandas_udf("array<struct<key:bigint,at:bigint,n:bigint>>")
    def located(keys: pd.Series, seeds: pd.Series, slots: pd.Series, offsets: pd.Series) -> pd.Series:
        return pd.Series([
            [{"key": k, "at": at, "n": n} for k in dict.fromkeys(None if k is None or pd.isna(k) else int(k) for k in names) for at, n in locate(a, b, c, k)]
            for names, a, b, c in zip(keys, seeds, slots, offsets)
        ], dtype=object)

    # Only the index goes to Python; the payload is held once while its documents are read.
    def read(payload: Column) -> Column:
        return F.transform("documents", lambda d: F.struct(
            d["key"].alias("key"), d["at"].alias("at"), d["n"].alias("n_tokens"),
            F.crc32(F.substring(payload, (d["at"] * IDS.itemsize + 1).cast("int"), (d["n"] * IDS.itemsize).cast("int"))).alias("ids_crc32"),
        ))

    indexed = shards.select("bucket", "part", "payload", located("keys", "seeds", "slots", "offsets").alias("documents"))
    found = indexed.select("bucket", "part", F.inline(F.element_at(F.transform(F.array("payload"), read), 1)))
    totals = shards.groupBy("bucket").agg(F.sum("n_tokens").alias("n"))
    before_bucket = totals.select("bucket", F.coalesce(F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = Window.partitionBy("bucket").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = shards.select("bucket", "part", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("begin")).join(F.broadcast(before_bucket), "bucket")
    return found.join(begins, ["bucket", "part"]).select(
        "key", (F.col("before") + F.col("begin") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
