"""Periodic stretches of words: every run in a text, found on a suffix array.

A run is a stretch of words that repeats with some period at least twice and that
no neighbouring word extends. Its last square, two equal halves of one period each, is
followed by a word that breaks the period. So the suffixes at the starts of both halves
agree in exactly one period of words: they lie in one LCP interval of that depth, but
in different children of it. It is enough to look at the suffixes of all children but the
largest, and to see in the inverse suffix array whether the suffix one depth before or
behind is in the interval as well. The squares found are then rotated to the left as far as
the period holds, which gives the whole run. Suffix arrays are built for many texts at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.llm.shared import texts

#: Shorter runs are not reported, however often they repeat.
LEAST_WORDS = 12
#: Words of several texts that share a suffix array.
CHUNK_WORDS = 500_000
#: Suffixes that are compared with their neighbours at once.
_PAIRS = 2_000_000


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all suffixes, and per power of two the rank of each suffix by so many words.

    Doubling sorts only suffixes that are still tied. The last code must occur once.
    """
    n = len(codes)
    order = np.argsort(codes)
    starts = np.concatenate([[True], codes[order[1:]] != codes[order[:-1]]])
    # A group's rank is the place of its first suffix, so ranks never change once a suffix is alone.
    first = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = first
    ranks, width = [rank], 1
    while True:
        alone = starts & np.append(starts[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            return order, ranks
        suffixes = order[tied]
        # A tied suffix goes on for at least `width` words, since the last word is unique.
        following = rank[suffixes + width]
        resorted = np.lexsort((following, first[tied]))
        suffixes, following, group = suffixes[resorted], following[resorted], first[tied]
        order[tied] = suffixes
        starts[tied[1:]] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
        first = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
        rank = rank.copy()
        rank[suffixes] = first[tied]
        ranks.append(rank)
        width *= 2


def common_words(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many words the suffixes at a and b have in common at their start."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][a + length] == ranks[level][b + length]
        length += same << level
    return length


def _intervals(depths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place the nearest places before and behind it that are less deep."""
    before, behind, stack = [0] * len(depths), [len(depths)] * len(depths), []
    for place, depth in enumerate(depths):
        while stack and depths[stack[-1]] > depth:
            behind[stack.pop()] = place
        if stack:
            top = stack[-1]
            before[place] = before[top] if depths[top] == depth else top
        stack.append(place)
    return np.array(before), np.array(behind)


def squares(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Starts and periods of all squares that the next word breaks, and the suffix ranks."""
    order, ranks = suffix_array(codes)
    n = len(order)
    inverse = np.empty(n, np.int64)
    inverse[order] = np.arange(n)
    # depth[i]: what suffixes i - 1 and i of the order have in common. Place 0 ends every interval.
    depth = np.append([-1], common_words(order[:-1], order[1:], ranks))
    before, behind = _intervals(depth.tolist())
    places = np.flatnonzero(depth > 0)
    # The children of an interval lie between the places of its depth: one behind each, and one before the first.
    by_interval = places[np.lexsort((places, before[places]))]
    left, right, deep = before[by_interval], behind[by_interval], depth[by_interval]
    opens = np.ones(len(by_interval), bool)
    opens[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    ends = np.where(np.append(opens[1:], True), right, np.append(by_interval[1:], 0)) if len(opens) else right
    low = np.concatenate([by_interval, left[opens]])
    high = np.concatenate([ends, by_interval[opens]])
    owner = np.cumsum(opens) - 1
    owner = np.concatenate([owner, owner[opens]])
    size = high - low
    by_size = np.lexsort((size, owner))
    largest = by_size[np.append(owner[by_size][1:] != owner[by_size][:-1], True)] if len(by_size) else by_size
    small = np.ones(len(size), bool)
    small[largest] = False
    period, start, end = (values[opens][owner[small]] for values in (deep, left, right))
    low, high, size = low[small], high[small], size[small]
    found = [np.zeros((2, 0), np.int64)]
    edges = np.append(np.flatnonzero(np.diff(np.cumsum(size) // _PAIRS, prepend=-1)), len(size)) if len(size) else [0]
    for a, b in zip(edges, edges[1:]):
        times = size[a:b]
        which = np.repeat(np.arange(a, b), times)
        suffix = order[np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + low[which]]
        for step in (1, -1):
            other = suffix + step * period[which]
            inside = (other >= 0) & (other < n)
            place = inverse[np.where(inside, other, 0)]
            hit = inside & (place >= start[which]) & (place < end[which]) & ((place < low[which]) | (place >= high[which]))
            found.append(np.stack([np.minimum(suffix, other)[hit], period[which][hit]]))
    starts, periods = np.unique(np.concatenate(found, 1), axis=1)
    return starts, periods, ranks


def _repetitive(which: np.ndarray, distinct: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches of words that may hold runs.

    Each two neighbouring words of a run occur again one period away, but for those in the
    middle of a run of exactly two periods. So a run lies between two pairs that occur
    once, or around one such pair with half of it on either side.
    """
    _, pair, often = np.unique(which[:-1] * distinct + which[1:], return_inverse=True, return_counts=True)
    cuts = np.concatenate([[0], np.flatnonzero(often[pair] == 1) + 1, [len(which)]])
    sizes = np.diff(cuts)
    half = np.concatenate([[False], sizes >= (least + 1) // 2, [False]])
    kept = (sizes >= least) | half[1:-1] & (half[:-2] | half[2:])
    edges = np.diff(np.concatenate([[0], kept, [0]]).astype(np.int8))
    return cuts[:-1][edges[:-1] == 1], cuts[np.flatnonzero(edges == -1)]


def runs(codes: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs as rows of start, length and smallest period, by start and then period."""
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    n = len(codes)
    _, which, often = np.unique(codes, return_inverse=True, return_counts=True)
    begins, ends = _repetitive(which, len(often), least)
    if not len(begins):
        return np.zeros((0, 3), np.int64)
    sizes = ends - begins + 1  # one more word for the end of each stretch, different from all others
    at = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(begins - at, sizes)
    words = which[np.minimum(places, n - 1)]
    words[at + sizes - 1] = len(often) + np.arange(len(begins))
    start, period, _ = squares(words)
    # Rotate to the left: what comes before both halves, read backwards, is the same for so many words.
    _, backwards = suffix_array(np.append(words[::-1], words.max() + 1))
    last = len(words) - 1
    length = common_words(last - start + 1, last - (start + period) + 1, backwards)
    start, length = start - length, length + 2 * period
    kept = length >= np.maximum(least, 2 * period)
    start, length, period = start[kept], length[kept], period[kept]
    # Multiples of a run's smallest period give the same stretch again.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    rows = np.stack([places[start[first]], length[first], period[first]], 1)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def repeated_words(found: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in a run behind its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def find_repetitions(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The runs of every whole text, and the text without what they repeat.

    Words are what ASCII white space separates, numbered from 0. Returns per input row doc_id,
    runs (an array of start, length and period, by start and then period) and collapsed (the
    words that are left, joined by single spaces). Null and empty texts have no runs and an
    empty rest; repeated rows each give a row. `least` is the shortest run in words.
    """

    def search(waiting: list[tuple[int | None, list[bytes]]]) -> pa.RecordBatch:
        numbers = defaultdict(count().__next__)
        sizes = np.array([len(words) for _, words in waiting])
        codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words for _, words in waiting)), np.int64, sizes.sum())
        # A word counts only within its own text.
        codes += np.repeat(np.arange(len(sizes)), sizes) * (len(numbers) + 1)
        first = np.cumsum(sizes) - sizes
        found = runs(codes, least)
        owner = np.searchsorted(first, found[:, 0], "right") - 1
        drop = repeated_words(found, len(codes))
        rest = [b" ".join(words) for _, words in waiting]
        for i in np.unique(owner).tolist():
            words, gone = waiting[i][1], drop[first[i] : first[i] + sizes[i]]
            rest[i] = b" ".join([words[k] for k in np.flatnonzero(~gone).tolist()])
        parts = [pa.array(found[:, 0] - first[owner]), pa.array(found[:, 1]), pa.array(found[:, 2])]
        ends = np.searchsorted(owner, np.arange(len(waiting) + 1)).astype(np.int32)
        listed = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
        columns = [pa.array([doc_id for doc_id, _ in waiting], pa.int64()), listed, pa.array(rest, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, held = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                waiting.append((doc_id, text.as_py().split()))
                held += len(waiting[-1][1])
                if held >= CHUNK_WORDS:
                    yield search(waiting)
                    waiting, held = [], 0
            if waiting:
                yield search(waiting)

    source = texts(docs).select("doc_id", F.col("text").cast("binary").alias("text"))
    kinds = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"
    return source.mapInArrow(run, kinds).withColumn("collapsed", F.col("collapsed").cast("string"))
