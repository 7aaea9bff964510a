"""From raw documents to encoded training text, in five stages.

Low-quality documents go, one document of each group of near-duplicates stays, personal data
is replaced, sources are mixed, and the texts are encoded. Each stage reads what the one
before it wrote, so a failed run resumes at a stage and lost executors cost one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import byte_bpe, mixing, near_duplicates, personal_data, quality
from tabflow.llm.jobs import BYTE_RANKS, tokenizer_file
from tabflow.session import run_dir
from tabflow.sources.tables import read_table

#: Documents less likely to be good than this are left out.
LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of ``docs`` whose quality score is at least ``LEAST_QUALITY``."""
    sample = quality.labelled_sample(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "quality")
    return docs.where(quality.score(F.col("text"), quality.fit(docs, sample)) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    return near_duplicates.one_of_each(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars brought up to date."""
    text = personal_data.redact(F.col("text"), personal_data.fit(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once; those of smaller sources again, up to one and a half times on average."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in place of its text."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS))).drop("text")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``, each written to the shared folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
