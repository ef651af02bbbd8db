"""Exact duplicates of an incoming batch, within itself and against a stored snapshot.

Texts count as equal when they are identical after every run of ASCII white space
became one space. A snapshot never changes once written: one row per distinct
text, in buckets by digest, and one static binary fuse filter per bucket. For an
incoming batch

1. the batch's own copies are grouped by digest;
2. each distinct digest is screened by its bucket's filter, which takes about
   nine bits a key and misses nothing;
3. only digests that pass are joined with the snapshot's exact buckets;
4. the texts of all documents that share a digest are compared byte for byte.

Digests of 32 bytes are all that is shuffled for documents without a copy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline.llm.shared import broadcast_if_small, stage, texts, without_copies

#: Digests a bucket's filter is made for, on average.
BUCKET_KEYS = 1024


def normalised(text: str | Column) -> Column:
    """Every run of space, tab, line feed, vertical tab, form feed and return as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


class FuseFilter:
    """A static 3-wise binary fuse filter with 8-bit fingerprints.

    Each key has one slot in each of three neighbouring segments. Building it
    removes keys that are alone in a slot until none is left, then sets those
    slots in reverse order so that a key's three slots xor to its fingerprint.
    """

    def __init__(self, slots: np.ndarray, seed: int, segment: int):
        self.slots, self.seed, self.segment = slots, seed, segment

    @staticmethod
    def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
        x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))

    @classmethod
    def _places(cls, keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The three slots of each key, and its fingerprint."""
        mixed = cls._mix(keys, seed)
        first = (mixed >> np.uint64(32)) * np.uint64(size - 2 * segment) >> np.uint64(32)
        low = np.uint64(segment - 1)
        # The two later slots move within their segments, which follow that of the first.
        second = first + np.uint64(segment) ^ (mixed >> np.uint64(18) & low)
        third = first + np.uint64(2 * segment) ^ (mixed & low)
        return np.stack([first, second, third], 1).astype(np.int64), (mixed ^ mixed >> np.uint64(40)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = min(1 << max(2, int(math.log(n) / math.log(3.33) + 2.25)), 1 << 18)
        factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        size = (max(1, -(-round(n * factor) // segment) - 2) + 2) * segment
        for seed in range(1000):
            places, prints = cls._places(keys, seed, segment, size)
            order = cls._peel(places, size)
            if order is not None:
                slots = np.zeros(size, np.uint8)
                for key, slot in reversed(order):
                    others = np.bitwise_xor.reduce(slots[places[key]], axis=1) ^ slots[slot]
                    slots[slot] = prints[key] ^ others
                return cls(slots, seed, segment)
        raise RuntimeError("no seed gave a filter")

    @staticmethod
    def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Rounds of (keys, the slots in which each is alone), or None if some keys never are."""
        count = np.bincount(places.ravel(), minlength=size)
        keys_xor = np.zeros(size, np.int64)
        np.bitwise_xor.at(keys_xor, places.ravel(), np.repeat(np.arange(len(places)), 3))
        order, left = [], len(places)
        alone = np.flatnonzero(count == 1)
        while alone.size:
            keys, at = np.unique(keys_xor[alone], return_index=True)
            order.append((keys, alone[at]))
            left -= len(keys)
            touched = places[keys].ravel()
            np.subtract.at(count, touched, 1)
            np.bitwise_xor.at(keys_xor, touched, np.repeat(keys, 3))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        return order if left == 0 else None

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys the filter was not built with."""
        places, prints = self._places(keys, self.seed, self.segment, len(self.slots))
        return np.bitwise_xor.reduce(self.slots[places], axis=1) == prints


class Snapshot:
    """The distinct texts of documents accepted so far: digests with their lowest
    doc_id and number of rows, and the filters over them."""

    def __init__(self, digests: DataFrame):
        """`digests`: columns doc_id and digest, one row per document."""
        groups = stage(_groups(digests), "snapshot")
        self.buckets = max(1, -(-groups.count() // BUCKET_KEYS))
        self.groups = groups

        def build(bucket: pd.DataFrame) -> pd.DataFrame:
            made = FuseFilter.build(bucket["key"].to_numpy())
            columns = {"bucket": bucket["bucket"][:1], "slots": [made.slots.tobytes()]}
            return pd.DataFrame(columns | {"seed": [made.seed], "segment": [made.segment]})

        keys = groups.select(self.bucket(), _key())
        schema = "bucket bigint, slots binary, seed int, segment int"
        self.filters = stage(keys.groupBy("bucket").applyInPandas(build, schema), "filters")

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("digest"), F.lit(self.buckets)).alias("bucket")

    def screen(self, groups: DataFrame) -> DataFrame:
        """The groups whose digest the snapshot may hold."""

        def run(groups: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            if groups.empty or filters.empty:
                return groups[names].iloc[:0]
            row = filters.iloc[0]
            known = FuseFilter(np.frombuffer(row["slots"], np.uint8), int(row["seed"]), int(row["segment"]))
            return groups[names][known.contains(groups["key"].to_numpy())]

        names = groups.columns
        keyed = groups.select("*", self.bucket(), _key())
        return keyed.groupBy("bucket").cogroup(self.filters.groupBy("bucket")).applyInPandas(run, groups.schema)


def _key() -> Column:
    """A digest's 64-bit key in a filter."""
    return F.xxhash64("digest", F.lit(1)).alias("key")


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def deduplicate(docs: DataFrame, is_new: Column | None = None) -> DataFrame:
    """For every document, which copy of its text stays.

    `is_new` tells which rows are the incoming batch; the others make up the
    snapshot that they are held against. By default it is the upper half of the
    range of doc_id.

    Returns one row per input row: doc_id, keep_id (lowest doc_id with an equal
    text), group_size, kept and text_sha256. A null text equals an empty one.
    Rows that repeat a doc_id with the same text are one document and stay or go
    together; a null doc_id stays only if no copy has an id.
    """
    if is_new is None:
        low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
        is_new = F.col("doc_id") > F.lit(None if low is None else low + (high - low) // 2)
    source = texts(docs, F.coalesce(is_new, F.lit(False)).alias("is_new"))
    digest = F.unhex(F.sha2(normalised("text"), 256)).alias("digest")
    digests = stage(source.select("doc_id", "is_new", digest), "digests")

    snapshot = Snapshot(digests.where("not is_new"))
    incoming = stage(_groups(digests.where("is_new")), "incoming")
    candidates = snapshot.screen(incoming)
    stored = snapshot.groups.select("digest", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size"))
    known = candidates.join(stored, "digest").select(
        "digest", F.least("keep_id", "old_id").alias("keep_id"), (F.col("group_size") + F.col("old_size")).alias("n")
    )
    # Of a digest's groups (old, new, and both together) the one over both has the most rows.
    alone = snapshot.groups.unionByName(incoming).where("group_size > 1").withColumnRenamed("group_size", "n")
    shared = known.unionByName(alone).groupBy("digest").agg(F.min("keep_id").alias("keep_id"), F.max("n").alias("n"))
    shared = stage(shared, "shared")

    confirmed = _compare_bytes(source, digest, shared)
    result = digests.join(broadcast_if_small(confirmed), "digest", "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return result.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _compare_bytes(source: DataFrame, digest: Column, shared: DataFrame) -> DataFrame:
    """The shared digests, each checked to stand for one text only.

    Copies meet as equal grouping keys, and mostly within the task that reads
    them. Should two texts ever share a digest, the job fails instead of dropping one.
    """
    copies = source.select(digest, normalised("text").alias("text"))
    copies = copies.join(broadcast_if_small(shared.select("digest")), "digest", "left_semi")
    variants = copies.groupBy("digest", "text").agg(F.count("*").alias("rows")).groupBy("digest").agg(
        F.count("*").alias("variants")
    )
    differ = F.raise_error(F.concat(F.lit("different texts share the digest "), F.hex("digest")))
    checked = shared.join(variants, "digest").where(F.when(F.col("variants") == 1, True).otherwise(differ))
    return stage(checked.drop("variants"), "confirmed")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each text, with all its columns: that with the lowest doc_id. Rows that share an id are told apart."""
    verdicts = deduplicate(docs).where("group_size > 1").select("doc_id", F.col("text_sha256").alias("key"), "kept")
    return without_copies(docs, F.sha2(normalised(F.coalesce("text", F.lit(""))), 256), verdicts)
