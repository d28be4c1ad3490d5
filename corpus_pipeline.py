"""From raw documents to packed training sequences.

``run`` applies the stages in turn. Every stage takes the documents that the one
before it wrote, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.llm.exact_copies import drop_exact_copies
from payscope.llm.line_quality import keep_clean_texts
from payscope.llm.sequence_packing import packing_report
from payscope.llm.similar_texts import keep_one_of_each_group
from payscope.llm.source_mixing import corpus_mix
from payscope.session import stored


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that lose too much with them."""
    return keep_clean_texts(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its 5-word shingles."""
    return keep_one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents by the target weights; some come once per epoch."""
    return corpus_mix(docs).drop("_epoch")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return packing_report(docs)


STAGES = [
    ("clean lines", clean_lines),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mixed sources", mixed_sources),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``, each written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
