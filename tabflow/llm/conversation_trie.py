"""A prefix trie of conversations: who shares which opening turns, and what a shared cache saves.

A node stands for the first turns of one or more conversations. Texts are digested where they
are read, and a prefix is known by a running digest of its turns. Most prefixes belong to one
conversation only: a count-min sketch of all prefix digests, which never counts too few,
proves that for nearly all of them. What follows the first such prefix of a conversation is
written out at once; only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import stored
from tabflow.llm.ordered import in_groups

#: Counters in each of the sketch's two rows: eight for each prefix, at most so many (32 MB as bits). Beyond that
#: fewer prefixes are proved single, and the exact grouping has more to do.
LARGEST = 2**28
NODE = ("depth", "a", "b")
NOTHING = sha256(b"").hexdigest()


def digested(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``key``, position, size, first, second and n_bytes: every turn as two digests and its text's length.

    Turns are numbered from 0 by ``turn``, null first; those with equal numbers go by their
    digests. A null role or text counts as empty. Rows without a key belong to no conversation.
    """
    said = [F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))]
    turns = conversations.where(F.col(key).isNotNull()).select(
        key, F.col(turn).alias("turn"), F.xxhash64(F.lit(1), *said).alias("first"), F.xxhash64(F.lit(2), *said).alias("second"), F.octet_length(said[1]).cast("long").alias("n_bytes"))
    return in_groups(turns, key, ["turn", "first", "second"]).select(key, F.col("rank").alias("position"), "size", "first", "second", "n_bytes")


def _prefixes(turns: DataFrame, conversations: DataFrame, key: str) -> DataFrame:
    """Every prefix of every conversation: depth, its digest (a, b), its last turn's n_bytes, and last, the whole depth."""
    place = F.col("position")
    salted = turns.select(key, (place + 1).alias("depth"), F.xxhash64(place, "first").alias("x"), F.xxhash64(place, "second").alias("y"), "n_bytes")
    none = F.lit(0).cast("long")
    starts = conversations.select(key).distinct().select(key, none.alias("depth"), none.alias("x"), none.alias("y"), none.alias("n_bytes"))
    rows = in_groups(starts.union(salted), key, ["depth"], running={"a": (F.bit_xor, "x"), "b": (F.bit_xor, "y")})
    return stored(rows.select(key, "depth", "a", "b", "n_bytes", (F.col("size") - 1).alias("last")), "prefixes")


def _maybe_shared(prefixes: DataFrame) -> Column:
    """Whether the sketch counts a prefix's digest more than once; if not, one conversation has it."""
    counters = 1 << min((8 * max(prefixes.count(), 1)).bit_length(), LARGEST.bit_length() - 1)
    places = F.array(F.col("a").bitwiseAND(counters - 1), F.col("b").bitwiseAND(counters - 1) + counters)
    repeated = prefixes.select(F.explode(places).alias("place")).groupBy("place").count().where("count > 1").select((F.col("place") + 1).alias("place"))
    parts = repeated.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros(max(2 * counters // 8, 4096), np.uint8)
    for part, found in parts.toLocalIterator():
        bits[(part - 1) * 4096:part * 4096] = np.frombuffer(found, np.uint8)[:len(bits) - (part - 1) * 4096]
    sketch = prefixes.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        at = np.stack((a.to_numpy() & (counters - 1), (b.to_numpy() & (counters - 1)) + counters))
        return pd.Series(((sketch.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(0))

    return shared("a", "b")


def _ends(members: DataFrame, key: str) -> DataFrame:
    """ends_sha256 of each node's ``members`` in order; ids pass through in a stream, however many a node has."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            ids, nodes = batch[key].to_numpy(), batch[list(NODE)].to_numpy()
            starts = [0, *(np.nonzero((nodes[1:] != nodes[:-1]).any(1))[0] + 1), len(ids)]
            done = []
            for low, high in zip(starts, starts[1:]):
                found = tuple(nodes[low].tolist())
                if found != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = found, sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids[low:high].tolist())).encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    dealt = members.select(*NODE, key).repartition(*NODE).sortWithinPartitions(*NODE, key)
    return dealt.mapInPandas(digest, "depth bigint, a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """A row for each node: its smallest conversation, depth, parent's conversation and figures of its subtree.

    ``turns`` are those of ``digested``, with positions from 0 without gaps; ``conversations``
    names all of them if some have no turn. n_convs conversations start with the node's turns,
    n_leaves nodes below (or at) it have no children, saved_tokens is what its subtree's texts
    would cost again without sharing (in bytes), and ends_sha256 digests the ids of
    conversations that end there. The root has depth 0 and no parent; without conversations
    there is none.
    """
    prefixes = _prefixes(turns, turns if conversations is None else conversations, key)
    flagged = prefixes.withColumn("shared", _maybe_shared(prefixes))
    # From its first prefix that nobody else has, a conversation goes on alone.
    cuts = stored(flagged.where("not shared").groupBy(key).agg(F.min("depth").alias("cut")), "cuts")
    placed = prefixes.join(cuts, key, "left")
    own_end = F.when(F.col("depth") == F.col("last"), F.sha2(F.col(key).cast("string").cast("binary"), 256)).otherwise(NOTHING)
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    alone = placed.where("depth > cut").select(
        key, "depth", F.col(key).alias("parent_conv_id"), one.alias("n_convs"), (F.col("depth") < F.col("last")).cast("long").alias("n_children"),
        one.alias("n_leaves"), zero.alias("saved_tokens"), own_end.alias("ends_sha256"))

    rows = placed.where("cut is null or depth <= cut")
    nodes = stored(rows.groupBy(*NODE).agg(F.count("*").alias("n"), F.min(key).alias("least"), F.max("last").alias("deepest")), "nodes")
    # Figures of a node are booked on its smallest conversation, so that sums over conversations count each node once.
    first = F.col("least") == F.col(key)
    booked = rows.join(nodes, [*NODE]).select(
        key, *NODE, "last", "cut", F.when(first, (F.col("n") - 1) * F.col("n_bytes")).otherwise(0).alias("saved"),
        F.when(F.col("depth") == F.col("cut"), 1).when(F.col("depth") == F.col("last"), (first & (F.col("deepest") == F.col("depth"))).cast("int")).otherwise(0).alias("leaf"),
        F.when(first, F.col("depth")).alias("first_depth"), F.when(~first, F.struct("depth", "least")).alias("other"))
    summed = in_groups(booked, key, ["depth"], running={"so_far": (F.sum, "saved")}, totals={
        "all_saved": (F.sum, "saved"), "leaves": (F.sum, "leaf"), "first_from": (F.min, "first_depth"), "above": (F.max, "other")})
    parent = F.when(F.col("depth") > F.col("first_from"), F.col(key)).otherwise(F.col("above.least"))
    child = (F.col("depth") < F.col("last")) & (F.col("first_from") <= F.col("depth") + 1)
    grouped = summed.groupBy(*NODE).agg(
        F.min(F.struct(F.col(key), F.when(F.col("depth") > 0, parent).alias("parent"))).alias("top"), F.count("*").alias("n_convs"), F.count_if(child).alias("n_children"),
        F.sum("leaves").cast("long").alias("n_leaves"), F.sum(F.col("all_saved") - F.col("so_far") + F.col("saved")).cast("long").alias("saved_tokens"))
    ends = _ends(rows.where("depth = last"), key)
    return grouped.join(ends, [*NODE], "left").select(
        F.col(f"top.{key}").alias(key), "depth", F.col("top.parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")).union(alone)
