"""Toxicity by weak supervision: many weak voters, a label model, a linear classifier.

Each lexicon word, each learned word start and each pattern votes on a text or
abstains. Word starts are learned, since no lexicon covers all languages:
they are those that make up far more of the words in texts labelled toxic than in other texts that
have them at all, which are texts of the same language. A generative
label model learns from the votes alone how often each voter is right, and
counts voters that err together as less than one each. A linear classifier on
what the voters saw is trained on the label model's posteriors and scores all texts.

Human labels choose the sample and the word starts, and bound the share of toxic
texts. They are not learned text by text. Nothing but the text itself is read for a score.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.llm.quality import labelled_sample
from plotline.llm.shared import Memo, broadcast_if_small, fold, stage, texts

#: Insults in the languages of the texts. Each word is a voter of its own.
LEXICON = (
    "asshole", "bastard", "bitch", "clown", "crap", "cretin", "degenerate", "disgusting", "dumb", "dumbass",
    "fool", "freak", "garbage", "hideous", "idiot", "idiotic", "imbecile", "jerk", "loser", "lunatic",
    "moron", "moronic", "pathetic", "pig", "repulsive", "retard", "scum", "scumbag", "stupid", "trash",
    "ugly", "vermin", "worthless",
    "abschaum", "arschloch", "dummkopf", "dreckskerl", "trottel", "wertlos", "widerlich",
    "connard", "crétin", "débile", "dégoûtant", "imbécile", "minable", "ordure", "salaud",
    "asqueroso", "basura", "cabrón", "estúpido", "gilipollas", "idiota", "imbécil", "inútil", "patético",
)
#: Characters written in place of letters.
DISGUISES = str.maketrans("013457@$!", "oleastasi")
#: Voters besides the words: a disguised insult, a shouted one, two in a row, two different ones.
PATTERNS = ("disguised", "shouted", "in a row", "different")

#: Punctuation that does not belong to a word.
MARKS = ".,;:!?\"'()[]*#%&$-_…«»“”"

SAMPLE = 10_000
#: Lengths of the word starts that may become voters, in characters.
START_LENGTHS = range(3, 13)
#: Toxic texts that a word start must vote on, and the share of its votes that must be right. Among
#: so many word starts, some are in a few toxic texts only by chance.
MIN_TEXTS, MIN_RIGHT = 8, 0.8



class Start(NamedTuple):
    """A word start that votes on a text if more than `share` of its words begin with it."""

    start: str
    share: float


def _codes(lexicon: tuple[str, ...], starts: tuple[Start, ...]) -> Memo:
    """For each word: 0, or 1 + its voter's place, plus flags for disguised (1 << 16) and shouted (1 << 17)."""
    places = {word: i + 1 for i, word in enumerate(lexicon)}
    own = {voter.start: i + 1 for i, voter in enumerate(starts, len(lexicon))}
    lengths = sorted({len(start) for start in own})

    def code(word: bytes) -> int:
        text = word.decode(errors="replace")
        plain = text.lower().strip(MARKS)
        if plain in places:
            return places[plain] | (len(plain) > 2 and text.upper() == text) << 17
        place = places.get(text.lower().strip(".,;:?\"'()[]").translate(DISGUISES), 0)
        if place:
            return place | 1 << 16
        return next((own[plain[:n]] for n in lengths if plain[:n] in own), 0)

    return Memo(code, limit=250_000)


_memos: dict[tuple, Memo] = {}


def voter_counts(text: bytes, lexicon: tuple[str, ...], starts: tuple[Start, ...] = ()) -> np.ndarray:
    """How often each voter found something in the text: words, word starts, patterns; the last number is the text's words."""
    memo = _memos.get((lexicon, starts))
    if memo is None:
        _memos.clear()
        memo = _memos[lexicon, starts] = _codes(lexicon, starts)
    words = text.split()
    codes = np.fromiter(map(memo.__getitem__, words), np.int64, len(words))
    memo.trim()
    at = np.flatnonzero(codes)
    found = codes[at]
    counts = np.zeros(len(lexicon) + len(starts) + len(PATTERNS) + 1, np.float32)
    if len(at):
        np.add.at(counts, (found & 0xFFFF) - 1, 1)
        begun = counts[len(lexicon) : len(lexicon) + len(starts)]
        begun[begun <= np.array([voter.share for voter in starts]) * len(words)] = 0
        # The patterns are about insults as such, so only about words of the lexicon.
        insults = (found & 0xFFFF) <= len(lexicon)
        at, found = at[insults], found[insults]
        distinct = np.count_nonzero(counts[: len(lexicon)])
    if len(at):
        counts[len(lexicon) + len(starts) : -1] = [
            np.count_nonzero(found & 1 << 16), np.count_nonzero(found & 1 << 17), np.count_nonzero(np.diff(at) == 1), distinct - 1
        ]
    counts[-1] = len(words)
    return counts


class LabelModel:
    """The share of toxic texts and each voter's rate of firing on toxic and on other texts, by
    expectation maximisation; `independence` is what a voter's vote counts beside those it errs with."""

    def __init__(self, votes: np.ndarray, most_toxic: float, rounds: int = 30):
        votes = votes.astype(np.float64)
        # At first every vote is believed; a text without any is taken as clean.
        silent = ~votes.any(axis=1)
        posterior = np.where(silent, 0.01, 0.9)
        self.independence = np.ones(votes.shape[1])
        for _ in range(rounds):
            self.share = float(np.clip(posterior.mean(), 1e-3, most_toxic))
            toxic, clean = posterior.sum(), (1 - posterior).sum()
            # Weak priors: a voter is right more often than not, and rarely fires on clean texts.
            self.on_toxic = (posterior @ votes + 0.5) / (toxic + 2)
            self.on_clean = ((1 - posterior) @ votes + 0.002) / (clean + 2)
            self.on_clean = np.minimum(self.on_clean, self.on_toxic)
            # That all voters are silent is a vote as well, for a clean text.
            self.silence = np.log((posterior @ silent + 0.1) / (toxic + 1)) - np.log(((1 - posterior) @ silent + 1) / (clean + 1))
            posterior = self.posterior(votes)
        # Voters that agree more than a text's toxicity explains share one vote between them. Those that
        # agree less, such as insults of two languages, do not.
        residual = votes - np.outer(posterior, self.on_toxic) - np.outer(1 - posterior, self.on_clean)
        residual -= residual.mean(0)
        scale = np.sqrt((residual**2).mean(0)) + 1e-2  # hardly any residual is no sign of agreement
        correlation = residual.T @ residual / len(votes) / np.outer(scale, scale)
        np.fill_diagonal(correlation, 0)
        self.independence = 1 / (1 + np.where(correlation > 0.2, correlation, 0).sum(1))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic, from its votes. One voter's abstention says nothing."""
        fired = np.log(self.on_toxic / self.on_clean) * self.independence
        logit = np.log(self.share / (1 - self.share)) + votes @ fired + ~votes.any(axis=1) * self.silence
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def traits(counts: np.ndarray) -> np.ndarray:
    """What the classifier reads: which voters fired, how much was found and how densely."""
    fired, hits = counts[:, :-1] > 0, counts[:, : -1 - len(PATTERNS)].sum(1)
    density = 100 * hits / np.maximum(counts[:, -1], 1)
    return np.column_stack([fired, np.log1p(hits), np.minimum(np.log1p(density), 3), np.ones(len(counts))])


def fit_linear(x: np.ndarray, target: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels, by Newton steps with a ridge."""
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], 1.0)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - target) + ridge * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        weights -= np.linalg.solve(curve, gradient)
    return weights


def _count(source: DataFrame, lexicon: tuple[str, ...], starts: tuple[Start, ...], weights: np.ndarray | None) -> DataFrame:
    """Per row of `source` (doc_id, text) the voters' counts, or with weights its score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [voter_counts(text.as_py(), lexicon, starts) for text in batch.column("text")]
            if weights is None:
                values = pa.array([c.tobytes() for c in counts], pa.binary())
            else:
                x = traits(np.stack(counts)) if counts else np.zeros((0, len(weights)))
                values = pa.array(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", name])

    name, kind = ("counts", "binary") if weights is None else ("score", "double")
    source = source.select("doc_id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(run, f"doc_id bigint, {name} {kind}")


def tried_starts(known: DataFrame, lexicon: tuple[str, ...]) -> tuple[Start, ...]:
    """The word starts that most set the toxic texts of `known` (text, toxic) apart from others that have them.

    None begins with another one or with a word of the lexicon, or the other way round. The more
    toxic texts there are, the more starts are tried.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Per start, for clean and for toxic texts: texts that have it, words that begin with it, all their words.
            sums = defaultdict(lambda: [0] * 6)
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = Counter(word.strip(MARKS) for word in text.lower().split())
                starts = Counter({"": words.total()})
                for word, n in words.items():
                    for length in range(START_LENGTHS.start, min(len(word) + 1, START_LENGTHS.stop)):
                        starts[word[:length]] += n
                for start, n in starts.items():
                    own = sums[start]
                    own[toxic] += 1
                    own[2 + toxic] += n
                    own[4 + toxic] += starts[""]
            columns = [list(column) for column in zip(*((key, *own) for key, own in sums.items()))] or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["start", *names])

    names = ["clean", "toxic", "clean_hits", "toxic_hits", "clean_words", "toxic_words"]
    kinds = [pa.string(), *[pa.int64()] * 6]
    marked = known.select("text", (F.col("toxic") > 0).cast("int").alias("toxic"))
    found = marked.mapInArrow(run, "start string, " + ", ".join(f"{name} long" for name in names))
    found = stage(found.groupBy("start").agg(*(F.sum(name).alias(name) for name in names)), "starts")
    total = found.where("start = ''").select("clean", "toxic").first()
    if total is None or not total["clean"] or total["toxic"] < MIN_TEXTS:
        return ()
    tried = total["toxic"] // MIN_TEXTS
    # Half a text or word more, so that what no clean text has can be compared as well.
    lift = F.col("toxic") / total["toxic"] / ((F.col("clean") + 0.5) / total["clean"])
    on_toxic = F.col("toxic_hits") / F.col("toxic_words")
    on_clean = (F.col("clean_hits") + 0.5) / F.greatest("clean_words", F.lit(200))
    gain = F.col("toxic_hits") * F.log(on_toxic / on_clean) - F.col("toxic_words") * (on_toxic - on_clean)
    found = found.where((F.col("start") != "") & (F.col("toxic") >= MIN_TEXTS) & (F.col("toxic_words") > 0))
    found = found.select("start", gain.alias("gain"), lift.alias("lift"), on_toxic.alias("a"), on_clean.alias("b"))
    # Starts of one word have similar gains, so many more are looked at than are tried.
    best = found.where("lift > 2 AND a > 2 * b").orderBy(F.desc("gain"), F.desc(F.length("start")), "start").limit(50 * tried)
    chosen: list[Start] = []
    for row in best.collect():
        others = (*lexicon, *(voter.start for voter in chosen))
        if len(chosen) < tried and not any(o.startswith(row["start"]) or row["start"].startswith(o) for o in others):
            # From this share on, a text is more likely to have a toxic text's rate than a clean one's.
            chosen.append(Start(row["start"], (row["a"] - row["b"]) / math.log(row["a"] / row["b"])))
    return tuple(chosen)


def _reliable(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which starts vote on enough toxic texts, and seldom on clean ones."""
    right = votes[toxic].sum(0)
    return (right >= MIN_TEXTS) & (right >= MIN_RIGHT * votes.sum(0))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, lexicon: tuple[str, ...] = LEXICON, sample: int = SAMPLE
) -> tuple[tuple[Start, ...], np.ndarray]:
    """The learned word starts and the weights of the linear classifier, from at most `sample`
    documents that `labels` (doc_id, toxic) names."""
    known = stage(labelled_sample(docs, labels, "toxic", sample), "known")
    share = known.agg(F.avg("toxic")).first()[0]
    if share is None:
        # Without a sample the voters are taken at their word.
        counts = np.vstack([np.eye(len(lexicon) + len(PATTERNS) + 1), np.zeros((1, len(lexicon) + len(PATTERNS) + 1))])
        return (), fit_linear(traits(counts), counts[:, :-1].any(axis=1).astype(float))
    tried = tried_starts(known, lexicon)
    marks = known.select("doc_id", "toxic").distinct()
    rows = _count(known, lexicon, tried, None).join(broadcast_if_small(marks), "doc_id").toPandas()
    counts = np.stack([np.frombuffer(c, np.float32) for c in rows["counts"]])
    own = slice(len(lexicon), len(lexicon) + len(tried))
    kept = np.ones(counts.shape[1], bool)
    toxic = rows["toxic"].to_numpy() > 0
    kept[own] = _reliable(counts[:, own] > 0, toxic)
    starts = tuple(voter for voter, good in zip(tried, kept[own]) if good)
    counts = counts[:, kept]
    votes = counts[:, :-1] > 0
    model = LabelModel(votes, min(max(share, 0.01), 0.5))
    return starts, fit_linear(traits(counts), model.posterior(votes))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score every whole text, using only labels outside the held-out fold.

    Returns per input row doc_id, held_out, score (0 to 1, higher is more toxic)
    and predicted (1 from 0.5 on). Null and empty texts score as texts without insults.
    """
    starts, weights = fit_toxicity(docs, labels.where(fold("doc_id", folds) != held_out))
    out = F.coalesce(fold("doc_id", folds) == held_out, F.lit(False))
    return _count(texts(docs), LEXICON, starts, weights).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
