"""Periodic runs against a brute-force search. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from plotline.llm import queries
from plotline.llm.repetitions import find_repetitions, runs


def brute_force(words, least):
    """Every run by trying each period: stretches in which all words a period apart agree."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def rest(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_brute_force(least):
    dice = random.Random(least)
    for _ in range(400):
        words = [dice.randrange(dice.choice([1, 2, 3, 9])) for _ in range(dice.randint(0, 70))]
        if words and dice.random() < 0.5:
            start, period = dice.randrange(len(words)), dice.randint(1, 20)
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start) if start + i % period < len(words)]
        assert [tuple(run) for run in runs(np.array(words, np.int64), least).tolist()] == brute_force(words, least)


def test_documents_with_odd_rows(spark):
    line = "see the river walk by the old mill"
    texts = {
        1: None,
        2: "",
        3: " \n ",
        4: "one two three",
        5: "intro " + " \n".join([line] * 5) + " end",
        6: "ha " * 30_000,
        7: "ab cd " * 6 + "other words between " + "x y z " * 7,
        8: "\u0085   " * 8,  # neither separates words
    }
    rows = [(k, t, "kept out") for k, t in texts.items()] + [(None, texts[5], "x"), (5, texts[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = find_repetitions(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row["doc_id"] or 5] or "").encode().split()
        if len(words) < 1000:
            expected = brute_force(words, 12)
            assert [tuple(run) for run in row["runs"]] == expected
            assert row["collapsed"] == rest([word.decode() for word in words], expected)
    assert {row["doc_id"]: row["collapsed"] for row in found}[6] == "ha"
    longest = {row["doc_id"]: row for row in queries.periodic_runs(docs).collect()}
    assert longest[7]["start"] == 15 and longest[7]["length"] == 21 and longest[7]["exponent_milli"] == 7000
    assert longest[1]["start"] is None and longest[1]["n_runs"] == 0
    assert find_repetitions(docs.limit(0)).count() == 0
