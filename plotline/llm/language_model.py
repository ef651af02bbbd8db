"""A log-bilinear language model over word classes, with exact word counts below it.

The probability of a word is that of its class after the class of the word
before, times the word's share of its class:

* The end of a text and each of the most frequent words are classes of their own; how many there are follows
  the number of distinct words. Other words are classed by a hash of their last letters, which carry language and inflection.
* Class transitions come from a log-bilinear model: the previous class has a
  vector, a matrix turns it into a prediction, and its product with every class's
  vector gives a score. It is trained with noise-contrastive estimation. There are
  few classes, so the expected noise is summed over all of them, not sampled, and
  a matrix product normalises all transitions exactly.
* A word's share of its class is its count, plus one, over all training texts.

Counts and transitions are gathered from every training text. The frequent words
are few enough to send to all workers; the others meet their counts in a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.llm.shared import broadcast_if_small, fold, stage, texts

#: Ends each text; no word can contain white space.
END = b"\n"
SHARED_CLASSES = 128
#: As many words have a class of their own as the number of distinct words to this power. The table of
#: transitions so grows a little slower than the vocabulary.
GROWTH = 0.4
#: Words whose counts every worker holds, at most.
HEAD_WORDS = 200_000
#: Distinct words a task counts before it passes them on.
COUNTER_WORDS = 500_000


def shared_class(word: bytes) -> int:
    """The class, among the shared ones, of a word that has none of its own."""
    return zlib.crc32(word[-3:]) % SHARED_CLASSES


def _words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words and the end."""
    words = text.lower().split()
    words.append(END)
    return words


def _source(docs: DataFrame, *columns) -> DataFrame:
    source = texts(docs, *columns)
    return source.withColumn("text", F.col("text").cast("binary"))


def count_words(docs: DataFrame) -> DataFrame:
    """word and n over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter: Counter = Counter()

        def rows() -> pa.RecordBatch:
            columns = [pa.array(counter.keys(), pa.binary()), pa.array(counter.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counter.update(_words(text.as_py()))
                if len(counter) >= COUNTER_WORDS:
                    yield rows()
                    counter.clear()
        yield rows()

    return _source(docs).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Head(dict):
    """Place in the tables of each frequent word; other words have the place of their class."""

    def __missing__(self, word: bytes) -> int:
        return self.size + shared_class(word)

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words))))
        self.size = len(words)


_heads: dict[int, Head] = {}


def _head(words) -> Head:
    """Built once per worker process from a broadcast list."""
    if words.id not in _heads:
        _heads.clear()
        _heads[words.id] = Head(words.value)
    return _heads[words.id]


class _Words:
    """A broadcast list of words with an id that survives pickling."""

    def __init__(self, broadcast):
        self.broadcast, self.id = broadcast, broadcast._jbroadcast.id()

    def __getstate__(self):
        return {"broadcast": self.broadcast, "id": self.id}

    @property
    def value(self) -> list[bytes]:
        return self.broadcast.value


def count_transitions(docs: DataFrame, words: _Words, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each, over all documents; a text starts after an end."""
    kinds = int(classes.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = _head(words)
        total = np.zeros(kinds * kinds, np.int64)
        for batch in batches:
            waiting, held = [np.array([head[END]])], 0
            for text in batch.column("text"):
                own = _words(text.as_py())
                waiting.append(np.fromiter(map(head.__getitem__, own), np.int64, len(own)))
                held += len(own)
                if held > 500_000:
                    total += _transitions(classes[np.concatenate(waiting)], kinds)
                    waiting, held = [np.array([head[END]])], 0
            total += _transitions(classes[np.concatenate(waiting)], kinds)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    pairs = _source(docs).mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    rows = pairs.toPandas()  # at most one row for each pair of classes
    matrix = np.zeros(kinds * kinds)
    matrix[rows["pair"].to_numpy(np.int64)] = rows["n"]
    return matrix.reshape(kinds, kinds)


def _transitions(classes: np.ndarray, kinds: int) -> np.ndarray:
    return np.bincount(classes[:-1] * kinds + classes[1:], minlength=kinds * kinds)


def fit_log_bilinear(counts: np.ndarray, width: int = 24, noise: float = 20.0, steps: int = 400) -> np.ndarray:
    """log10 P(next class | class), from the transitions' counts, by noise-contrastive estimation.

    Every seen transition is told apart from `noise` random ones drawn from the classes' own frequencies.
    """
    n = len(counts)
    seen = counts / max(counts.sum(), 1)
    frequency = (counts.sum(0) + 0.1) / (counts.sum() + 0.1 * n)
    before = seen.sum(1, keepdims=True)
    rng = np.random.default_rng(0)
    p = {"context": rng.normal(0, 0.1, (n, width)), "turn": np.eye(width), "target": rng.normal(0, 0.1, (n, width))}
    p["bias"] = np.log(frequency)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    offset = np.log(noise * frequency)
    for step in range(1, steps + 1):
        predicted = p["context"] @ p["turn"]
        real = 1 / (1 + np.exp(-np.clip(predicted @ p["target"].T + p["bias"] - offset, -30, 30)))
        error = before * noise * frequency * real - seen * (1 - real)
        to_predicted = error @ p["target"]
        found = {
            "context": to_predicted @ p["turn"].T,
            "turn": p["context"].T @ to_predicted,
            "target": error.T @ predicted,
            "bias": error.sum(0),
        }
        for name, gradient in found.items():
            mean, square = moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            rate = 0.02 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            p[name] = p[name] - rate * mean / (np.sqrt(square) + 1e-10)
    scores = p["context"] @ p["turn"] @ p["target"].T + p["bias"]
    highest = scores.max(1, keepdims=True)
    return (scores - highest - np.log(np.exp(scores - highest).sum(1, keepdims=True))) / np.log(10)


@dataclass
class LanguageModel:
    """`n` words in training, `distinct` of them; `transitions`, and by place in the tables
    each word's class, log10(count + 1) and log10 share of its class (for a class's place:
    the share of a word never seen)."""

    n: int
    distinct: int
    words: _Words
    counts: DataFrame
    transitions: np.ndarray
    classes: np.ndarray
    log_counts: np.ndarray
    shares: np.ndarray


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The words above a count that at most `most` words reach.

    The limit is read off a short histogram, so no task sends words that are not in the result.
    """
    step = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).toPandas().sort_values("step")
    held = steps["step"][steps["words"][::-1].cumsum() <= most]
    return counts.where(step >= (int(held.min()) if len(held) else 1 << 20))


def fit_language_model(docs: DataFrame, head_words: int = HEAD_WORDS) -> LanguageModel:
    """Learn from every given document. The driver holds `head_words` words and the class tables."""
    counts = stage(count_words(docs), "words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent_words(counts, head_words).toPandas().sort_values(["n", "word"], ascending=[False, True])
    ends = int(top["n"][top["word"] == END].sum())
    top = top[top["word"] != END]
    # The end comes first, so that it has a class of its own however long the texts are.
    words, seen = [END, *map(bytes, top["word"])], np.append(ends, top["n"].to_numpy(np.int64))
    own = min(len(words), 1 + int(total[1] ** GROWTH))
    classes = np.array([i if i < own else own + shared_class(w) for i, w in enumerate(words)])
    classes = np.append(classes, own + np.arange(SHARED_CLASSES))

    # Size of each shared class: the words seen here, and all the others by the same rule.
    last = F.when(F.length("word") > 3, F.substring("word", -3, 3)).otherwise(F.col("word"))
    sizes = counts.groupBy((F.crc32(last) % SHARED_CLASSES).alias("class"))
    sizes = sizes.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toPandas()
    of_class = np.zeros((2, SHARED_CLASSES))
    of_class[:, sizes["class"].to_numpy(np.int64)] = sizes[["n", "distinct"]].to_numpy(float).T
    for word, n in zip(words[:own], seen):
        if n:
            of_class[:, shared_class(word)] -= n, 1
    whole = np.log10(np.maximum(of_class.sum(0), 0) + 1)

    log_counts = np.append(np.log10(seen + 1), np.zeros(SHARED_CLASSES))
    shares = np.where(classes < own, 0.0, log_counts - whole[np.maximum(classes - own, 0)])
    sent = _Words(docs.sparkSession.sparkContext.broadcast(words))
    transitions = fit_log_bilinear(count_transitions(docs, sent, classes))
    return LanguageModel(int(total[0]), int(total[1]), sent, counts, transitions, classes, log_counts, shares)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known (seen in training), train_tokens, base_score and score per row.

    base_score is the log10 probability under add-one word frequencies, score that
    under the model. A null or empty text is its end alone.
    """
    words, classes, log_counts, shares = model.words, model.classes, model.log_counts, model.shares
    transitions = model.transitions

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, row = _head(words), TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = _words(text.as_py())
                places = np.fromiter(map(head.__getitem__, own), np.int64, len(own))
                kinds = classes[places]
                score = transitions[np.append(classes[head[END]], kinds[:-1]), kinds].sum() + shares[places].sum()
                rare = [own[i] for i in np.flatnonzero(places >= head.size)]
                known = int(np.count_nonzero(log_counts[places]))
                out.append((row, doc_id, len(own), known, log_counts[places].sum(), score, rare))
                row += 1
            columns = list(zip(*out)) or [()] * len(kinds_of)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds_of.values())]
            yield pa.RecordBatch.from_arrays(arrays, list(kinds_of))

    kinds_of = {"row": pa.int64(), "doc_id": pa.int64(), "n_tokens": pa.int64(), "known": pa.int64()}
    kinds_of |= {"log_counts": pa.float64(), "log_score": pa.float64(), "rare": pa.list_(pa.binary())}
    schema = "row bigint, doc_id bigint, n_tokens bigint, known bigint, log_counts double, log_score double, rare array<binary>"
    scored = stage(_source(docs).mapInArrow(run, schema), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("log_found"))
    all_words = float(np.log10(model.n + model.distinct + 1))
    found, log_found = F.coalesce("found", F.lit(0)), F.coalesce("log_found", F.lit(0.0))
    return scored.join(stage(rare, "rare"), "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + found).alias("n_known"),
        F.lit(model.n).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_found - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("log_score") + log_found).alias("score"),
    )


def score_documents(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Train on all documents outside the held-out fold and score every document; adds held_out."""
    is_held_out = F.coalesce(fold("doc_id", folds) == held_out, F.lit(False))
    model = fit_language_model(docs.where(~is_held_out))
    return score_texts(docs, model).withColumn("held_out", is_held_out)
