"""The language model's probabilities. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from plotline.llm import language_model


@pytest.mark.parametrize("words, texts", [(3000, 4), (20, 300)])
def test_probabilities_of_all_next_words_add_up_to_one(spark, words, texts):
    dice = random.Random(0)
    # With long texts hundreds of words are more frequent than the end of a text.
    vocabulary = [f"w{i:x}" for i in range(700)]
    rows = [(i, " ".join(dice.choices(vocabulary, k=words))) for i in range(texts)]
    model = language_model.fit_language_model(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert np.allclose((10**model.transitions).sum(1), 1)
    # Each class's words, and one word never seen where it is shared, have all of its probability.
    assert np.allclose(np.bincount(model.classes, 10**model.shares), 1)
    assert np.count_nonzero(model.classes == model.classes[0]) == 1


def test_classes_follow_the_vocabulary(spark):
    sizes = []
    for distinct in (100, 3000):
        docs = spark.createDataFrame([(0, " ".join(map(str, range(distinct))))], "doc_id bigint, text string")
        sizes.append(len(language_model.fit_language_model(docs).transitions))
    assert sizes[1] > sizes[0] + 10
