"""Prepare a corpus for training: from raw documents to token ids.

The stages run in order, each on everything that the one before it kept:

1. ``quality``: texts that fail the quality rules go.
2. ``shared_lines``: boilerplate lines that many sources share go, from all documents but one.
3. ``near_duplicates``: of each group of similar documents, the one with the smallest id stays.
4. ``decontamination``: documents that benchmark passages cover to a twentieth or more go.
5. ``tokens``: texts are encoded; decoding the ids gives the text back.

Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.llm.byte_pairs import decode_tokens, default_vocabulary, encode_texts
from unitwise.llm.decontamination import is_contaminated, mark_contamination
from unitwise.llm.near_duplicates import drop_near_duplicates
from unitwise.llm.quality import filter_quality
from unitwise.llm.shared_lines import remove_shared_lines
from unitwise.session import new_run_dir, work_dir
from unitwise.sources.tables import publish_table, read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps texts that are usual for their source; a null or empty text fails the base rules and goes."""
    return filter_quality(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``n_chars`` follows the text where lines went; a null text stays null."""
    left = remove_shared_lines(docs)
    chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", chars).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A text without words, or a row without ``doc_id``, resembles nothing and stays."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A null or empty text has no words to hit and stays; so does every document if the benchmark is empty."""
    marked = mark_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.where(~is_contaminated(F.col("contamination"))).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``token_ids`` and ``n_tokens``, and whether decoding gives the text back.

    The encoded rows are stored before they are decoded: in one go, every task would keep two Python workers
    in memory, one with the encoder's tables and one with the decoder's.
    """
    encoded = publish_table(encode_texts(docs, default_vocabulary()), new_run_dir(spark, "token_ids"))
    decoded = decode_tokens(encoded, default_vocabulary())
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return decoded.withColumns({"n_tokens": (F.octet_length("token_ids") / 4).cast("long"), "round_trip": exact}).drop("text", "decoded")


STAGES = [
    ("quality", quality),
    ("shared_lines", shared_lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written in the shared folder and read again."""
    folder = f"{work_dir(spark)}/corpus/run-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
