"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and returns what is left of `docs`, with
the same columns; the last returns the packed pieces. `folder` holds the tables
`documents` and `labels`. Between stages the documents are written to shared
storage, so a stage that fails starts from the last one's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotline.llm.exact_duplicates import drop_copies
from plotline.llm.near_duplicates import drop_near_copies
from plotline.llm.packing import pack
from plotline.llm.quality import drop_poor
from plotline.llm.secret_scan import redact
from plotline.llm.shared import read_documents, stage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return drop_poor(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, one stays."""
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near duplicates, one stays."""
    return drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets in the texts are replaced; all documents stay."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    # Workers still hold memory of the earlier stages.
    return pack(docs, words_held=100_000)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_version),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other."""
    docs = read_documents(spark, folder)
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
