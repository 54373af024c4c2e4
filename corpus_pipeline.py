"""From raw documents to packed training sequences: a pipeline of corpus operators.

Each stage reads what the one before it kept, as Parquet in the cluster's shared folder, so a lost
executor repeats tasks of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm import language, line_duplicates, near_duplicates, packing, secrets, tables
from shoplake.llm.queries import tokenizer


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without letters or in no known language; those that mix several known ones stay."""
    return language.in_known_languages(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier document or line has, and documents that have no other line."""
    return line_duplicates.without_repeated_lines(docs, drop_spent=True)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens by a mask."""
    return secrets.redacted(docs)


def in_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document's pieces a place in training sequences."""
    return packing.packed(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language_identification", in_known_language),
    ("line_deduplication", without_repeated_lines),
    ("near_deduplication", one_of_each_group),
    ("secret_scan", without_secrets),
    ("sequence_packing", in_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the table ``documents`` in ``data_dir`` through all stages; returns the places of all pieces."""
    docs = tables.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir), name)
    return docs
