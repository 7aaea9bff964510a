"""Byte-level BPE encoding and decoding, with long texts encoded as overlapping chunks.

A pre-token never depends on text before it. So two splits of one text that began at
different places agree for good once they share a boundary. A long text is therefore cut
into overlapping chunks, each split into pre-tokens by a task of its own; where the splits
of two neighbours first agree in their overlap, the text is cut; and the pieces between
the cuts are encoded in parallel. Texts of at most one chunk are a single piece.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.common import pack, unpack, with_outputs

#: Splits text into pre-tokens; belongs to the 50k byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A match that ends this many characters before a chunk does can't change with what follows.
SETTLED = 4


def read_ranks(path: str) -> bytes:
    """The rank file's bytes; they travel with the tasks, so executors need no such file."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=table, special_tokens={})


def boundaries(text: str, split: str, last: bool) -> list[int]:
    """Where pre-tokens of ``text`` begin, as far as they are settled."""
    known = len(text) if last else len(text) - SETTLED
    return [0, *(m.end() for m in regex.finditer(split, text) if m.end() <= known)]


def encode_pieces(text: Column, ranks: bytes, split: str = SPLIT) -> Column:
    """Packed ids of each text, encoded in one go; null counts as empty."""

    # Not an iterator: Spark then runs what reads the ids in the same Python worker.
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = encoding(ranks, split)
        return pd.Series([pack(bpe.encode_ordinary(t)) if t else b"" for t in texts], dtype=object)

    return encode(text)


@lru_cache(maxsize=4)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in ranks.splitlines() if line)}


def decode_ids(ids: np.ndarray, ranks: bytes) -> bytes:
    return b"".join(map(token_bytes(ranks).__getitem__, ids.tolist()))


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that packed ids stand for, joined in order."""

    @F.pandas_udf("binary")
    def to_bytes(packed: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(unpack(p), ranks) for p in packed], dtype=object)

    return to_bytes(ids)


def cut_points(texts: DataFrame, split: str, chunk: int, overlap: int) -> DataFrame:
    """key, cuts: where each text may be cut, from its chunks' splits (``texts``: key, text)."""
    n = F.ceil(F.length("text") / chunk).cast("int")
    begins = F.explode(F.sequence(F.lit(0), n - 1)).alias("i")
    chunks = texts.select("key", "text", begins).select(
        "key", "i", F.substring("text", F.col("i") * chunk + 1, F.lit(chunk + overlap)).alias("part"),
        (F.length("text") <= F.col("i") * chunk + chunk + overlap).alias("last"),
    ).repartition("key", "i")

    @F.pandas_udf("head array<int>, tail array<int>")
    def split_chunk(i: pd.Series, part: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for k, text, whole in zip(i, part, last):
            at = boundaries(text, split, whole)
            rows.append(([k * chunk + p for p in at if p < overlap], [k * chunk + p for p in at if p >= chunk]))
        return pd.DataFrame(rows, columns=["head", "tail"])

    by_text = Window.partitionBy("key").orderBy("i")
    shared = F.array_min(F.array_intersect("at.tail", F.lead("at.head").over(by_text)))
    cuts = chunks.select("key", "i", split_chunk("i", "part", "last").alias("at")).withColumn("cut", shared)
    # Splits are known to agree only as long as every junction so far had a shared boundary.
    agreed = F.min(F.col("cut").isNotNull()).over(by_text)
    return cuts.withColumn("agreed", agreed).groupBy("key").agg(
        F.array_sort(F.collect_set(F.when(F.col("agreed"), F.col("cut")))).alias("cuts")
    )


def encode(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", split: str = SPLIT,
           chunk: int = 1 << 16, overlap: int = 1 << 10) -> DataFrame:
    """Add ``ids``: the packed token ids of every whole text.

    Null and empty texts give no ids. Repeated long texts are encoded once. A text whose
    chunks find no shared boundary (one pre-token longer than the overlap) is one piece
    from there on, so ids never depend on ``chunk``. A column named like ``ids`` is replaced.
    """
    is_long = F.coalesce(F.length(text) > chunk, F.lit(False))
    short = with_outputs(df.where(~is_long), {ids: encode_pieces(F.col(text), ranks, split)})
    long = df.where(is_long).withColumn("_text_key", F.sha2(F.col(text).cast("binary"), 256))
    texts = long.groupBy(F.col("_text_key").alias("key")).agg(F.first(text).alias("text"))
    ends = F.concat(F.array(F.lit(0)), "cuts", F.array(F.length("text")))
    pieces = texts.join(cut_points(texts, split, chunk, overlap), "key").withColumn("ends", ends).select(
        "key", "text", "ends", F.explode(F.sequence(F.lit(1), F.size("ends") - 1)).alias("i")
    ).select(
        "key", "i", F.expr("substring(text, ends[i - 1] + 1, ends[i] - ends[i - 1])").alias("piece")
    ).repartition("key", "i")
    joined = pieces.select("key", F.struct("i", encode_pieces(F.col("piece"), ranks, split).alias("ids")).alias("p")).groupBy("key").agg(
        F.expr("aggregate(array_sort(collect_list(p)), binary(''), (all, p) -> concat(all, p.ids))").alias("_ids")
    )
    whole = long.join(joined, long["_text_key"] == joined["key"]).drop("key", "_text_key")
    return short.unionByName(with_outputs(whole, {ids: F.col("_ids")}).drop("_ids"))
