"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages with one label for the whole bag. Every passage
is encoded, a gated attention network learns which passages matter, and the
document's score comes from the weighted mean of its passages. So one passage of
junk can decide about a long document without a label of its own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline.llm.shared import Memo, broadcast_if_small, fold, stage, texts

PASSAGE_WORDS = 64
#: Labelled documents that the model is fitted on, at most, picked by a hash of their id.
SAMPLE = 10_000
#: Words whose passages are encoded together.
CHUNK_WORDS = 1_000_000

SYMBOLS = re.compile(r"[#*$%&|<>~^=_{}\\]")


def word_code(word: bytes) -> int:
    """Traits of a word in the low bits, and a hash of it above them to compare words by.

    Bits 0 and 1: length class; 2: all capitals; 3: doubled exclamation or question mark; 4: symbols; 5: digits.
    """
    text = word.decode(errors="replace")
    n = len(text)
    code = (n > 2) + (n > 6) + (n > 14)
    code |= (n > 1 and text.isupper()) << 2
    code |= (text.endswith(("!!", "??", "!?"))) << 3
    code |= bool(SYMBOLS.search(text)) << 4
    code |= any(c.isdigit() for c in text) << 5
    return zlib.crc32(word) << 6 | code


_codes = Memo(word_code)


def encode_passages(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Traits of every passage of every document, and the number of its first passage."""
    sizes = np.array([len(d) for d in documents], np.int64)
    passages = np.maximum(-(-sizes // PASSAGE_WORDS), 1)
    first = np.cumsum(passages) - passages
    codes = np.concatenate(documents) if len(documents) else np.zeros(0, np.int64)
    within = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(first, sizes) + within // PASSAGE_WORDS
    total = int(passages.sum())
    words = np.bincount(passage, minlength=total)
    traits = [passage[codes & 3 == length] for length in range(4)]
    traits += [passage[codes & bit != 0] for bit in (4, 8, 16, 32)]
    for lag in (1, 2, 3):
        same = np.flatnonzero(codes[lag:] == codes[:-lag]) + lag
        traits.append(passage[same[within[same] >= lag]])
    shares = [np.bincount(t, minlength=total) / np.maximum(words, 1) for t in traits]
    return np.stack([*shares, words / PASSAGE_WORDS], 1).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and a linear score, fitted with Adam."""

    def __init__(self, features: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        shapes = {"encode": (features, hidden), "shift": (hidden,), "content": (hidden, hidden), "gate": (hidden, hidden)}
        shapes |= {"attend": (hidden,), "score": (hidden,), "bias": (1,)}
        self.p = {k: rng.normal(0, 1 / np.sqrt(v[0]), v) if len(v) > 1 else np.zeros(v) for k, v in shapes.items()}
        self.p["attend"], self.p["score"] = rng.normal(0, 0.3, (2, hidden))

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, bags = self.p, np.diff(np.append(first, len(x)))
        h = np.tanh((x - self.mean) / self.scale @ p["encode"] + p["shift"])
        content, gate = np.tanh(h @ p["content"]), _sigmoid(h @ p["gate"])
        weight = np.exp(np.clip((content * gate) @ p["attend"], -30, 30))
        weight /= np.repeat(np.add.reduceat(weight, first), bags)
        pooled = np.add.reduceat(weight[:, None] * h, first)
        score = _sigmoid(pooled @ p["score"] + p["bias"])
        return {"h": h, "content": content, "gate": gate, "weight": weight, "pooled": pooled, "score": score, "bags": bags}

    def predict(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(x, first)["score"]

    def _gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self._forward(x, first)
        error = (f["score"] - labels) / len(labels)
        to_pooled = np.repeat(error[:, None] * p["score"], f["bags"], axis=0)
        to_weight = (to_pooled * f["h"]).sum(1)
        mean = np.repeat(np.add.reduceat(f["weight"] * to_weight, first), f["bags"])
        to_logit = f["weight"] * (to_weight - mean)
        to_content = to_logit[:, None] * p["attend"] * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_logit[:, None] * p["attend"] * f["content"] * f["gate"] * (1 - f["gate"])
        to_h = f["weight"][:, None] * to_pooled + to_content @ p["content"].T + to_gate @ p["gate"].T
        to_h *= 1 - f["h"] ** 2
        return {
            "encode": ((x - self.mean) / self.scale).T @ to_h,
            "shift": to_h.sum(0),
            "content": f["h"].T @ to_content,
            "gate": f["h"].T @ to_gate,
            "attend": (f["content"] * f["gate"]).T @ to_logit,
            "score": f["pooled"].T @ error,
            "bias": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 800, batch: int = 256) -> AttentionModel:
        """`bags`: the passages of each document."""
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(0), every.std(0) + 1e-3
        rng = np.random.default_rng(1)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(bags), min(batch, len(bags)))
            sizes = np.array([len(bags[i]) for i in chosen])
            found = self._gradients(np.concatenate([bags[i] for i in chosen]), np.cumsum(sizes) - sizes, labels[chosen])
            for name, gradient in found.items():
                gradient = gradient + 1e-4 * self.p[name]
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                rate = 0.02 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                self.p[name] = self.p[name] - rate * mean / (np.sqrt(square) + 1e-8)
        return self


def _described(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The passages of the texts and each text's first one, for some texts at a time."""
    waiting, held = [], 0
    for text in texts:
        words = text.split()
        waiting.append(np.fromiter(map(_codes.__getitem__, words), np.int64, len(words)))
        _codes.trim()
        held += len(words)
        if held >= CHUNK_WORDS:
            yield encode_passages(waiting)
            waiting, held = [], 0
    if waiting:
        yield encode_passages(waiting)


def _scores(texts: Iterable[bytes], model: AttentionModel) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.predict(x, first) for x, first in _described(texts))])


def passages(docs: DataFrame, model: AttentionModel | None = None) -> DataFrame:
    """Per document its passage traits, or with a model its score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (text.as_py() for text in batch.column("text"))
            if model:
                values = pa.array(_scores(found, model))
            else:
                traits = []
                for x, first in _described(found):
                    ends = np.append(first, len(x))
                    traits += [x[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                values = pa.array(traits, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", name])

    name, kind = ("score", "double") if model else ("passages", "binary")
    source = texts(docs)
    source = source.select("doc_id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(run, f"doc_id bigint, {name} {kind}")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, *columns: Column) -> DataFrame:
    """At most `limit` labelled documents with the column `label` and `columns`, the same ones on every run."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias(label))
    known = stage(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit), "labelled")
    return texts(docs, *columns).join(F.broadcast(known), "doc_id")  # `limit` rows of two numbers


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AttentionModel:
    """Fit the model on documents that `labels` (doc_id, quality 0 or 1) marks.

    The driver receives passage traits of at most `sample` documents, not their
    texts. Without labels of both kinds every score is 0.5 or above, so nothing is rejected.
    """
    known = labelled_sample(docs, labels, "quality", sample)
    marks = known.select("doc_id", "quality").distinct()
    rows = passages(known).join(broadcast_if_small(marks), "doc_id").select("passages", "quality").toPandas()
    features = encode_passages([np.zeros(0, np.int64)])[0].shape[1]
    model = AttentionModel(features)
    if rows["quality"].nunique() < 2:
        model.p["score"] *= 0
        return model
    bags = [np.frombuffer(p, np.float32).reshape(-1, features) for p in rows["passages"]]
    return model.fit(bags, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Score every whole text, learning only from labels outside the held-out fold.

    Returns per input row doc_id, held_out, score (0 to 1, higher is better) and
    predicted (1 from 0.5 on). Null and empty texts are one passage without words.
    """
    model = fit_quality(docs, labels.where(fold("doc_id", folds) != held_out))
    scored = passages(docs, model)
    out = F.coalesce(fold("doc_id", folds) == held_out, F.lit(False))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows whose text the model does not reject, with all their columns. Each row is judged by its own text."""
    model = fit_quality(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ((text.as_py() or "").encode() for text in batch.column("text"))
            yield batch.filter(pa.array(_scores(found, model) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
