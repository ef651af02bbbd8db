"""Near duplicates: dart signatures, banded joining and an exact check of each link.

A text is the set of its five-word shingles. DartMinHash throws darts at the
plane of element weight against rank: hashing decides where darts fall, the same
for every text, a dart counts if it falls within its element's weight, and each
coordinate of the signature keeps the dart of lowest rank. Two texts agree in a
coordinate with the probability of their weighted Jaccard similarity.

Bands of coordinates are joined to find candidates. In each bucket the text that
shares most buckets is the leader: for a family of edited copies that is the text
they derive from. Every other text of the bucket is compared with the leader on
its whole shingle set. So a bucket of n texts costs about n comparisons, not n
squared, and equal texts are compared once.

That leaves buckets whose texts are not all connected yet. Their texts are matched
by their rarest shingles: two sets as similar as required share one among the first
few of both, if all sets are sorted alike, and its places tell how much the sets can
still have in common. Texts that only share a passage or a template rarely pass this
test, and no pair that is similar fails it. So the only links that can be missed are
those of two texts without a common band.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.llm.shared import Memo, broadcast_if_small, stage, texts, without_copies

SHINGLE = 5
SIMILARITY = 0.8
#: A pair at the similarity threshold shares a band with a probability of 0.9996.
BANDS, ROWS = 20, 5
#: Shingles whose darts are thrown together.
CHUNK = 200_000
#: Shingle sets up to this size are sent to all workers; larger ones are joined by a shuffle.
SETS_BYTES = 16 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_words = Memo(lambda word: xxhash.xxh64_intdigest(word))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """A hash for each run of `size` words; a shorter text is one shingle."""
    words = text.split()
    _words.trim()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    if len(hashes) < size:
        hashes = np.append(hashes, np.zeros(size - len(hashes), np.uint64))
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * _FACTOR + hashes[i : len(hashes) - size + 1 + i]
    return mix(total)


def dart_signatures(elements: list[np.ndarray], k: int, weights: list[np.ndarray] | None = None) -> np.ndarray:
    """One row of `k` dart hashes for each set of hashed elements; no set may be empty.

    Elements that a set names twice count once. `weights` defaults to 1 each.
    """
    sizes = np.array([len(e) for e in elements])
    owner = np.repeat(np.arange(len(elements)), sizes)
    ids = np.concatenate(elements) if elements else np.zeros(0, np.uint64)
    weight = np.concatenate(weights) if weights else np.ones(len(ids))
    # A region of the plane spans one unit of weight; heavier elements have several.
    regions = np.ceil(weight).astype(np.int64)
    floor = np.arange(regions.sum()) - np.repeat(np.cumsum(regions) - regions, regions)
    owner, weight = np.repeat(owner, regions), np.repeat(weight, regions)
    ids = mix(np.repeat(ids, regions) + floor.astype(np.uint64) * _FACTOR)
    signatures = np.zeros((len(elements), k), np.uint64)
    best = np.full((len(elements), k), np.inf)
    total = np.bincount(owner, weight, len(elements))
    darts = k * np.log(k) + 2 * k  # so many fill all coordinates with high probability
    open_sets = np.ones(len(elements), bool)
    while open_sets.any():
        chosen = open_sets[owner]
        own, region, top, room = owner[chosen], ids[chosen], weight[chosen], floor[chosen]
        limit, rank, count = darts / total[own], np.zeros(len(own)), 0
        found = []
        while len(own):
            count += 1
            dart = mix(region + np.uint64(count * 0x632BE59BD9B4E019 & (1 << 64) - 1))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            near = rank < limit
            own, region, top, room, rank = own[near], region[near], top[near], room[near], rank[near]
            limit, dart = limit[near], mix(dart[near])
            height = room + (dart >> np.uint64(40)).astype(np.float64) / (1 << 24)
            hit = height < top
            found.append((own[hit] * k + (dart[hit] % np.uint64(k)).astype(np.int64), rank[hit], mix(dart[hit])))
        slot, at, dart = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(-at)  # the lowest rank is written last and stays
        signatures.ravel()[slot[order]] = dart[order]
        best.ravel()[slot[order]] = at[order]
        open_sets = np.isinf(best).any(axis=1)
        darts *= 2
    return signatures


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band, different for the same values in another band."""
    parts = signatures.reshape(len(signatures), bands, rows)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for row in range(rows):
        key = mix(key * _FACTOR + parts[:, :, row])
    return key.astype(np.int64)


def sketch(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, node (the text's hash) and its band keys, one row per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            distinct, first, which = np.unique(nodes, return_index=True, return_inverse=True)
            keys, waiting, held = [], [], 0
            for n, at in enumerate(first.tolist(), 1):
                waiting.append(shingles(batch.column("text")[at].as_py()))
                held += len(waiting[-1])
                if held >= CHUNK or n == len(first):
                    keys.append(band_keys(dart_signatures(waiting, bands * rows), bands, rows))
                    waiting, held = [], 0
            if keys:
                flat = pa.array(np.concatenate(keys)[which].ravel())
                offsets = pa.array(np.arange(len(nodes) + 1, dtype=np.int32) * bands)
                columns = [batch.column("doc_id"), batch.column("node"), pa.ListArray.from_arrays(offsets, flat)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "keys"])

    return _hashed(docs).mapInArrow(run, "doc_id bigint, node bigint, keys array<bigint>")


def _hashed(docs: DataFrame) -> DataFrame:
    source = texts(docs)
    return source.select("doc_id", F.xxhash64("text").alias("node"), F.col("text").cast("binary").alias("text"))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = [np.unique((shingles(t.as_py()) >> np.uint64(32)).astype(np.uint32).view(np.int32)) for t in batch["text"]]
        held = pa.array(held, pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("node"), held], ["node", "shingles"])


def shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and its shingles (32-bit hashes), one row for each of the given texts."""
    wanted = _hashed(docs).join(broadcast_if_small(nodes), "node", "left_semi")
    # Copies of a text give the same set, so any one of them will do.
    sets = wanted.mapInArrow(_sets, "node bigint, shingles array<int>").groupBy("node")
    return stage(sets.agg(F.first("shingles").alias("shingles")), "shingles")


def compare(docs: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Which of the pairs (node, leader) are similar, by their whole shingle sets: adds `linked`."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch["a"], batch["b"]):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                small, large = sorted((len(a), len(b)))
                both = len(np.intersect1d(a, b, assume_unique=True)) if small >= similarity * large - 1e-9 else 0
                linked.append(both >= similarity * (len(a) + len(b) - both) - 1e-9)
            columns = [batch.column("node"), batch.column("leader"), pa.array(linked, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "leader", "linked"])

    nodes = stage(pairs.select(F.explode(F.array("node", "leader")).alias("node")).distinct(), "compared")
    held = shingle_sets(docs, nodes)
    first = held.withColumnRenamed("shingles", "a")
    second = held.select(F.col("node").alias("leader"), F.col("shingles").alias("b"))
    both = pairs.join(broadcast_if_small(first, SETS_BYTES), "node")
    both = both.join(broadcast_if_small(second, SETS_BYTES), "leader")
    return both.select("node", "leader", "a", "b").mapInArrow(judge, "node bigint, leader bigint, linked boolean")


def links(docs: DataFrame, sketches: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (node, leader) of similar texts that connect every group of near duplicates."""
    nodes = sketches.groupBy("node").agg(F.first("keys").alias("keys"))
    rows = stage(nodes.select("node", F.explode("keys").alias("key")), "bands")
    sizes = stage(rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "sizes")
    members = stage(rows.join(broadcast_if_small(sizes), "key"), "members")
    scores = stage(members.groupBy("node").agg(F.sum("size").alias("score")), "scores")
    scored = members.join(broadcast_if_small(scores), "node")
    leaders = scored.groupBy("key").agg(F.max(F.struct("score", "node"))["node"].alias("leader"))
    followers = members.join(broadcast_if_small(stage(leaders, "leaders")), "key").where("node <> leader")
    pairs = stage(followers.select("node", "leader").distinct(), "followers")
    found = stage(compare(docs, pairs, similarity).where("linked").select("node", "leader"), "links")

    labels = components(found)
    labelled = members.join(broadcast_if_small(labels), "node", "left")
    labelled = stage(labelled.select("key", "node", F.coalesce("label", "node").alias("label")), "labelled")
    apart = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    apart = stage(apart.select("key"), "apart")
    rest = labelled.join(broadcast_if_small(apart), "key", "left_semi").select("node", "label").distinct()
    pairs = stage(rare_matches(docs, stage(rest, "rest"), similarity), "matches")
    more = compare(docs, pairs, similarity).where("linked").select("node", "leader")
    return found.unionByName(stage(more, "links"))


def rare_matches(docs: DataFrame, nodes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (node, leader) of texts that may be similar, out of `nodes` (node, label); labels of a pair differ.

    No similar pair is missing. Shingles are sorted by how many texts hold them. Those of one text only come first
    and match nothing, so they are counted, but not joined.
    """
    sets = shingle_sets(docs, nodes.select("node"))
    held = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    ranked = held.join(common, "shingle").groupBy("node", "size")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
    # A text meets longer ones by its first `short` shingles, and shorter ones by its first `long`.
    share = similarity / (1 + similarity)
    ranked = ranked.select(
        "node",
        "size",
        "common",
        (F.col("size") - F.size("common")).alias("own"),
        (F.col("size") - F.ceil(2 * share * F.col("size") - 1e-9) + 1).alias("short"),
        (F.col("size") - F.ceil(similarity * F.col("size") - 1e-9) + 1).cast("int").alias("long"),
    ).where("own < long")
    first = ranked.select("node", "size", "own", "short", F.posexplode(F.expr("slice(common, 1, long - own)")))
    first = first.join(broadcast_if_small(nodes), "node").select(
        "node",
        "label",
        "size",
        F.col("col.shingle").alias("shingle"),
        (F.col("own") + F.col("pos")).alias("place"),
        "short",
        # Sizes of similar texts lie in the same step or in neighbouring ones.
        F.floor(F.log("size") / math.log(1.01 / similarity)).alias("step"),
    )
    first = stage(first, "rare")
    longer = first.select("shingle", "step", *(F.col(c).alias(f"{c}_b") for c in ("node", "label", "size", "place")))
    shorter = first.where("place < short").withColumn("step", F.explode(F.array("step", F.col("step") + 1)))
    both = shorter.join(longer, ["shingle", "step"]).where(
        (F.col("label") != F.col("label_b"))
        & (F.struct("size", "node") < F.struct("size_b", "node_b"))
        & (F.col("size") >= similarity * F.col("size_b") - 1e-9)
        & (
            F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
            >= share * (F.col("size") + F.col("size_b")) - 1e-9
        )
    )
    return both.select("node", F.col("node_b").alias("leader")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and label: the lowest node that it is connected with, over edges (node, leader).

    Each round takes the lowest label among neighbours and then that label's own
    label, so the rounds grow with the logarithm of a chain's length.
    """
    both = edges.unionByName(edges.select(F.col("leader").alias("node"), F.col("node").alias("leader")))
    both = stage(both.distinct(), "edges")
    labels = stage(both.groupBy("node").agg(F.least("node", F.min("leader")).alias("label")), "labels")
    while True:
        near = both.join(broadcast_if_small(labels.select(F.col("node").alias("leader"), "label")), "leader")
        near = near.groupBy("node").agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("label"), F.col("label").alias("was"))
        lower = stage(lower, "lower")
        jump = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = lower.join(broadcast_if_small(jump), "label")
        new = stage(new.select("node", F.least("label", "next").alias("label"), "was"), "labels")
        labels = new.select("node", "label")
        if new.where("label <> was").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """For every document, the group of near duplicates that it belongs to.

    Returns one row per input row: doc_id, class_id (the lowest doc_id of the
    group), class_size (rows), kept (one text of each group) and text_hash. Words are
    what ASCII white space separates. Texts under five words are similar only if
    their words are equal; null and empty texts form one group. Rows that repeat
    a doc_id and text stay or go together.
    """
    sketches = stage(sketch(docs), "sketches")
    labels = components(links(docs, sketches, similarity))
    texts_seen = sketches.groupBy("node").agg(F.min("doc_id").alias("low"), F.count("*").alias("n"))
    labelled = stage(
        texts_seen.join(broadcast_if_small(labels), "node", "left").withColumn("label", F.coalesce("label", "node")),
        "labelled",
    )
    groups = stage(
        labelled.groupBy("label")
        .agg(F.min(F.struct(F.isnull("low"), "low", "node")).alias("first"), F.sum("n").alias("class_size"))
        .where("class_size > 1")
        .select("label", F.col("first.low").alias("class_id"), F.col("first.node").alias("class_node"), "class_size"),
        "groups",
    )
    classes = stage(
        labelled.join(broadcast_if_small(groups), "label").select("node", "class_id", "class_node", "class_size"), "classes"
    )
    result = sketches.select("doc_id", "node").join(broadcast_if_small(classes), "node", "left")
    class_id = F.coalesce("class_id", "doc_id")
    return result.select(
        "doc_id",
        class_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("doc_id").eqNullSafe(class_id) & (F.col("node") == F.coalesce("class_node", "node"))).alias("kept"),
        F.col("node").alias("text_hash"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group, with all its columns. Rows that share an id are told apart by their text."""
    verdicts = near_duplicates(docs).where("class_size > 1").select("doc_id", F.col("text_hash").alias("key"), "kept")
    return without_copies(docs, F.xxhash64(F.coalesce("text", F.lit(""))), verdicts)
