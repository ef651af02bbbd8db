"""Main text of web pages: layouts that the model has not seen, odd pages, exact messages. All pages are made up for the tests."""

import itertools

import numpy as np
import pytest

from plotline.llm.page_examples import Composer, labelled_pages
from plotline.llm.page_text import Page, build_tree, example_model, extract_text, main_texts

PROSE = "The old mill stands by the river, and its wheel still turns when the water is high."
CASES = {
    "named parts": (
        f"<body><div class='top-menu'><a href=a>Home</a> <a href=b>News</a></div><div class='post'><h1>A mill</h1><p>{PROSE}"
        f"<p>Short.</div><div id='comments'><p>{PROSE}</p><p>I liked it a lot, thank you!</p></div></body>",
        f"A mill {PROSE} Short.",
    ),
    "parts inside the article": (
        f"<main><h1>Mill</h1><p>{PROSE}</p><div class='ad'>Buy a new wheel.</div><p>It is&nbsp;\n old &amp; gr&#101;y.</p>"
        f"<form><p>Subscribe to our letter.</p><input></form></main><footer>&copy; Mill</footer>",
        f"Mill {PROSE} It is old & grey.",
    ),
    "broken off": (f"<nav><ul><li><a href=x>Start</a></ul></nav><article><p>{PROSE}</p><p>And then", f"{PROSE} And then"),
    "emphasis": (f"<article><p>{PROSE} It is <b>re</b>built<br>every year.</p></article>", f"{PROSE} It is rebuilt every year."),
    "no markup": (PROSE, PROSE),
    "scripts": (f"<head><title>T</title><style>p</style></head><article><script>'</p>'</script><p>{PROSE}</p></article>", PROSE),
    "null": (None, ""),
    "empty": ("", ""),
    "only a menu": ("<nav><a href=a>Home</a><a href=b>News</a></nav>", ""),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, name, html, "x") for i, (name, (html, _)) in enumerate(CASES.items())]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id bigint, url string, html string, text string")
    result = extract_text(pages).collect()
    assert len(result) == len(rows) + 1
    return {row["url"]: row["text"] for row in result}


@pytest.mark.parametrize("name", CASES)
def test_main_text(found, name):
    assert found[name] == CASES[name][1]


def test_messages_give_exact_probabilities():
    tree = build_tree([Page("<div><p>one two</p><ul><li>three</li></ul></div>")])
    model, n = example_model(), len(tree.label)
    weight = {}
    for states in itertools.product((0, 1), repeat=n):
        score = sum(tree.traits[i] @ model.node for i in range(n) if states[i])
        pairs = ((i, p) for i, p in enumerate(tree.parent) if p >= 0)
        score += sum(tree.edges[i] @ model.edge[:, states[p], states[i]] for i, p in pairs)
        weight[states] = np.exp(score)
    total = sum(weight.values())
    expected = [sum(w for s, w in weight.items() if s[i]) / total for i in range(n)]
    assert np.allclose(model.marginals(tree)[0], expected)


def test_pages_that_were_not_learned_from():
    pages = [Page(html) for html in labelled_pages(200, seed=10**6)]
    right = sum(len(text) for page in pages for node, text in page.blocks if page.nodes[node][4])
    kept = main_texts(pages, example_model())
    assert 0.95 < sum(map(len, kept)) / right < 1.05


def test_very_deep_and_long_pages():
    deep = "<div>" * 20_000 + PROSE + "</div>" * 20_000
    long = "<article>" + f"<p>{PROSE}</p>" * 5_000 + "</article>"
    texts = main_texts([Page(deep), Page(long)], example_model())
    assert texts[1] == " ".join([PROSE] * 5_000)
    assert Composer(3).page() == Composer(3).page()
