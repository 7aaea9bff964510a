"""What several corpus operators share: folds, bounded sampling, working tables, byte packing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.session import run_dir

IDS = np.dtype("<u4")


def held_out(key: Column) -> Column:
    """True for the quarter of rows that no model learns labels from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def bounded_sample(df: DataFrame, rows: int, *keys: str, of: int) -> DataFrame:
    """At most ``rows`` rows, the same ones on every run: those whose keys hash lowest.

    ``of`` is the number of rows of ``df``. Hashes far above the share that is wanted are left
    out before rows are ordered, so that the one task which orders them gets few more than
    ``rows``. Where very many rows repeat a key, the sample may be smaller.
    """
    wanted = rows + 6 * rows**0.5 + 20
    if wanted < of:
        df = df.where(F.xxhash64(*keys) < int(2**64 * wanted / of) - 2**63)
    return df.orderBy(F.xxhash64(*keys), *keys).limit(rows)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as a working table in the cluster's shared folder and read back.

    It cuts the lineage of a result that several steps read; a lost executor costs nothing.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_outputs(df: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """Add output columns; input columns of the same names are replaced."""
    return df.withColumns(outputs)


def pack(ids: Sequence[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, IDS).tobytes()


def unpack(data: bytes | None) -> np.ndarray:
    return np.frombuffer(data or b"", IDS)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
