"""Queries over the corpus tables: each reads the Parquet tables in a folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    bpe,
    language,
    language_model,
    line_duplicates,
    near_duplicates,
    nearest,
    packing,
    pages,
    passages,
    secrets,
    tables,
    top_scores,
)


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.main_text(tables.pages(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    return secrets.secret_report(tables.documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return bpe.round_trip(tables.documents(spark, data_dir), tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return packing.packed(tables.documents(spark, data_dir), tokenizer("word_bpe_49k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return language.identified(tables.documents(spark, data_dir))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_model.document_scores(tables.documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates.near_duplicates(tables.documents(spark, data_dir))


def top_scoring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    return top_scores.top_inner_products(tables.embeddings(spark, data_dir), F.col("vec_id") % 50 == 0)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth one."""
    return nearest.nearest(tables.embeddings(spark, data_dir), F.col("vec_id") % 20 == 0)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_duplicates.without_repeated_lines(tables.documents(spark, data_dir))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return passages.removed_passages(tables.documents(spark, data_dir))
