"""One entry per corpus report: ``job(spark, folder)`` reads the tables
``<folder>/<name>.parquet`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.llm import (
    exact_copies,
    language,
    line_quality,
    main_text,
    odd_sketches,
    repeated_passages,
    sequence_packing,
    shard_permutation,
    similar_texts,
    source_mixing,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the line rules for every document."""
    return line_quality.line_quality_report(_table(spark, folder, "documents"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their 3-word shingles."""
    return similar_texts.similar_text_report(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, a quarter of them held out."""
    return language.language_report(_table(spark, folder, "documents"))


def exact_copy_owners(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with the same text."""
    return exact_copies.exact_copy_report(_table(spark, folder, "documents"))


def repeated_passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """What is cut from every document because an earlier one has it."""
    return repeated_passages.repeated_passage_report(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    return shard_permutation.shard_report(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed to its target weights, one row per document and epoch."""
    return source_mixing.corpus_mix_report(_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return sequence_packing.packing_report(_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text_report(_table(spark, folder, "pages"))


def sketched_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 5-word shingles."""
    return odd_sketches.near_copy_report(_table(spark, folder, "documents"))
