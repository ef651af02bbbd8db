"""The text operators as queries over a folder of tables.

Each function takes a session and the folder that holds `documents` (doc_id,
text, source) and, where a classifier learns from it, `labels` (doc_id, quality,
toxic). Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm import (
    bpe,
    exact_duplicates,
    host_rules,
    language_model,
    near_duplicates,
    packing,
    page_text,
    quality,
    repetitions,
    secret_scan,
    token_files,
    toxicity,
    whitening,
)
from plotline.llm.shared import read_documents, staging_path

#: Spans that the plain patterns find, without those confirmed by structure.
PLAIN_KINDS = ("assign", "access", "hex")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under word frequencies and under the language model."""
    return language_model.score_documents(read_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(read_documents(spark, folder), with_ids=False)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number and positions of the secrets in every document."""
    found = secret_scan.find_secrets(read_documents(spark, folder))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN_KINDS))
    return found.select(
        "doc_id", *map(count, PLAIN_KINDS), F.sha2(joined(plain), 256).alias("base_sha256"), joined("spans").alias("spans")
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, and list where each document lies in them."""
    path = staging_path(spark, "token-files")
    token_files.write_token_files(read_documents(spark, folder), path)
    return token_files.read_token_files(spark, path, with_ids=False)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    return bpe.encode_and_decode(read_documents(spark, folder), outputs=False)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document's text is, learned from labelled documents."""
    return quality.score_quality(read_documents(spark, folder), _labels(spark, folder))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(read_documents(spark, folder))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts for the quality rules, and whether each document stays given its host."""
    return host_rules.apply_rules(read_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, by weak supervision."""
    return toxicity.score_toxicity(read_documents(spark, folder), _labels(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every document's text stays."""
    return exact_duplicates.deduplicate(read_documents(spark, folder))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in every document, the longest one, and digests of all runs and of what is left without them."""
    found = repetitions.find_repetitions(docs)
    # Of equally long runs the one that starts first counts, then the one with the smaller period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    columns = [F.col("doc_id"), F.size("runs").cast("long").alias("n_runs"), longest.alias("longest")]
    columns += [F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")]
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    exponent = F.floor(1000 * length / period)
    return found.select(*columns).select(
        "doc_id",
        "n_runs",
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        exponent.alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding, one row each."""
    found = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), 4)
    return found.select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "part.whitened",
        "part.explained",
        "identity_error",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
