"""Whole jobs over the stored tables ``documents``, ``labels`` and ``embeddings``.

Each is a function of (spark, tables_dir): it applies one operator with production settings
to a whole table and returns a row for each document or vector.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import byte_bpe, embedding_duplicates, exact_search, language, mixing, near_duplicates, personal_data, quality, token_store
from tabflow.llm.common import held_out, unpack
from tabflow.llm.word_tokenizer import encode_words
from tabflow.session import run_dir
from tabflow.sources.tables import read_table

BYTE_RANKS, WORD_TOKENIZER = "byte_bpe_50k.tiktoken", "word_bpe_49k.json"
#: Closes each document in the token store.
END_ID = 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted (score of 0.7 or more) of every document."""
    docs = read_table(spark, tables_dir, "documents")
    apart = held_out(F.col("doc_id"))
    sample = quality.labelled_sample(docs.where(~apart), read_table(spark, tables_dir, "labels"), "doc_id", "text", "quality")
    model = quality.fit(docs, sample)
    return docs.select("doc_id", apart.alias("held_out"), quality.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def keyed_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read back from a store of token ids."""
    docs = read_table(spark, tables_dir, "documents")
    with open(tokenizer_file(WORD_TOKENIZER), encoding="utf-8") as f:
        tokenizer = f.read()
    path = run_dir(spark, "token_store")
    token_store.write_store(docs, path, "doc_id", encode_words(F.col("text"), tokenizer, END_ID))
    return token_store.read_documents(spark, path).withColumnRenamed("key", "doc_id")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and of the bytes decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS))

    # Digests are taken where the ids are decoded, so that no text travels back.
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(packed: pd.Series) -> pd.DataFrame:
        rows = []
        for ids in map(unpack, packed):
            decimal = " ".join(map(str, ids.tolist())).encode()
            rows.append((len(ids), sha256(decimal).hexdigest(), sha256(byte_bpe.decode_ids(ids, ranks)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return byte_bpe.encode(docs, ranks).select("doc_id", digests("ids").alias("found")).select("doc_id", "found.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many spans of each kind patterns find, their digest, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.find(F.col("text"), personal_data.fit(docs)).alias("found")).select("doc_id", "found.*")
    # Kinds sort by their place in this list where two spans start together.
    order = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans):
        placed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
        return F.array_join(F.transform(F.array_sort(placed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, personal_data.KINDS),
        F.sha2(listed(F.col("fixed")).cast("binary"), 256).alias("base_sha256"), listed(F.concat("fixed", "added")).alias("spans"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id and source of every document of the mix, with its pass and its order in it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "source", "mix_pass", "mix_order")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document."""
    docs = read_table(spark, tables_dir, "documents")
    apart = held_out(F.col("doc_id"))
    model = language.fit(docs.where(~apart))
    return docs.select("doc_id", apart.alias("held_out"), language.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector."""
    return embedding_duplicates.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """query_id, rank, vec_id and score: the 20 vectors closest to every twentieth one, by whole-number product."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", exact_search.digitised(F.col("embedding")).alias("vector"))
    return exact_search.highest_products(vectors, vectors.where("vec_id % 20 = 0"))
