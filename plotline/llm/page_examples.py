"""Labelled web pages to learn from, composed in the layouts that sites commonly use.

All pages, names and words are made up. Each page has a main text, in one of many wrappers, between the usual
other parts: menus, headers, footers, sidebars, notices, adverts, forms and reader
comments. Parts are told by their element, by their name, by neither or by both, so a model has to
weigh all of these. Elements carry the attribute MARK: "1" for main text, "0" for other parts.
"""

from __future__ import annotations

import random

MARK = "data-main-text"
PAGES = 700

SYLLABLES = "an ba co de el fi ga hu in jo ka lu mo ne or pe qui ra si ta um vo we xi ya zo".split()
#: Names of wrappers around the main text. An empty name is one that tells nothing.
MAIN = ("", "", "content", "post-body", "entry-content", "articleBody", "story", "main", "wrapper-7", "text")
#: Other parts: elements they are made of, names they are given, and what they hold.
PARTS = (
    ("nav ul div", "menu nav main-menu breadcrumbs site-nav", "links"),
    ("header header div", "header site-header masthead top-bar", "links short"),
    ("footer footer div", "footer site-footer copyright foot-links", "short links prose"),
    ("aside div section", "sidebar side-column widget-area rail", "links prose short"),
    ("div div aside", "ad ads advert banner-ad promo sponsored-box", "short prose"),
    ("div section dialog", "cookie-notice consent alert notice gdpr-popup modal", "short prose"),
    ("form form div", "newsletter-form login search subscribe signup-box", "form short"),
    ("section div ol", "comments comment-list reader-comments discussion replies", "comments"),
    ("div section ul", "related-posts share-buttons tags social more-stories author-box", "links short"),
)


class Composer:
    """Composes one page."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def pick(self, options: str) -> str:
        return self.random.choice(options.split())

    def words(self, low: int, high: int) -> str:
        """A number of words, with a full stop or comma now and then."""
        number = self.random.randint(low, high)
        found = ["".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4))) for _ in range(number)]
        for i in range(number):
            if self.chance(0.12):
                found[i] += self.random.choice(".,.!?")
        return " ".join(found).capitalize() + "." * self.chance(0.8)

    def line(self, low: int, high: int) -> str:
        """Words with a link or emphasis in them, at times."""
        text = self.words(low, high)
        if self.chance(0.2):
            text += f" <a href='/x'>{self.words(1, 4)}</a> {self.words(1, 9)}"
        return f"<{(tag := self.pick('b i em span'))}>{text}</{tag}>" if self.chance(0.1) else text

    def links(self) -> str:
        made = [f"<a href='/{i}'>{self.words(1, 4)}</a>" for i in range(self.random.randint(2, 9))]
        return "<ul>" + "".join(f"<li>{link}</li>" for link in made) + "</ul>" if self.chance(0.7) else " | ".join(made)

    def filling(self, kind: str) -> str:
        if kind == "links":
            return self.links()
        if kind == "form":
            return f"<label>{self.words(1, 3)}</label><input name='q'><button>{self.words(1, 2)}</button><p>{self.words(3, 12)}</p>"
        if kind == "comments":
            tag, name = self.pick("div li article"), self.random.choice(("", "comment", "reply"))
            head = f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.6)
            return head + "".join(
                f"<{tag} class='{name}'><b>{self.words(1, 2)}</b><p>{self.line(3, 60)}</p></{tag}>"
                for _ in range(self.random.randint(1, 8))
            )
        if kind == "prose":
            return "".join(f"<p>{self.line(4, 40)}</p>" for _ in range(self.random.randint(1, 3)))
        return self.words(2, 14) if self.chance(0.6) else f"<p>{self.words(2, 14)}</p>"

    def part(self, which: int) -> str:
        """Another part than the main text, told by its element, its name or both."""
        tags, names, kinds = PARTS[which]
        tag, name = self.pick(tags), self.pick(names)
        if tag in ("nav", "header", "footer", "aside", "form") and self.chance(0.5):
            name = ""
        place = "id" if self.chance(0.2) else "class"
        return f"<{tag} {place}='{name}' {MARK}='0'>{self.filling(self.pick(kinds))}</{tag}>"

    def block(self) -> str:
        """A piece of the main text."""
        kind, text = self.random.random(), self.line(1, 4) if self.chance(0.2) else self.line(8, 90)
        if kind < 0.72:
            return f"<p>{text}</p>" if self.chance(0.85) else f"<p>{text}<br>"
        if kind < 0.8:
            return f"<h2>{self.words(2, 8)}</h2>"
        if kind < 0.86:
            return "<ul>" + "".join(f"<li>{self.line(2, 20)}</li>" for _ in range(self.random.randint(2, 6))) + "</ul>"
        if kind < 0.9:
            return f"<blockquote><p>{text}</p></blockquote>"
        if kind < 0.93:
            rows = (f"<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 5)}</td></tr>" for _ in range(self.random.randint(2, 5)))
            return f"<table>{''.join(rows)}</table>"
        if kind < 0.96:
            return f"<figure><img src='a'><figcaption>{self.words(3, 12)}</figcaption></figure>"
        return f"<div>{text}</div>"

    def main(self) -> str:
        """The main text in its wrappers, at times with other parts among its blocks."""
        blocks = [self.block() for _ in range(self.random.choice((1, 1, 2, 3, 5, 8, 13, 30)))]
        if self.chance(0.8):
            blocks.insert(0, f"<h1>{self.words(2, 12)}</h1>")
        for which in (4, 6, 7, 8):
            if self.chance(0.12):
                at = len(blocks) if which == 7 else self.random.randint(1, len(blocks))
                blocks.insert(at, self.part(which))
        tag = self.pick("article article main div div section td")
        name = self.random.choice(MAIN) if tag in ("div", "section", "td") else self.random.choice(("", "", *MAIN))
        text = f"<{tag} class='{name}' {MARK}='1'>{''.join(blocks)}</{tag}>"
        if tag == "td":
            text = f"<table><tr>{text}</tr></table>"
        for _ in range(self.random.choice((0, 0, 1, 2))):
            text = f"<div class='{self.random.choice(('', 'wrap', 'container', 'row'))}'>{text}</div>"
        return text

    def page(self) -> str:
        kind = self.random.random()
        if kind < 0.05:  # text without any markup
            return f"<html {MARK}='1'>{self.words(1, 300)}"
        if kind < 0.1:  # only the main text, right in the body
            return f"<html><body {MARK}='1'>{''.join(self.block() for _ in range(self.random.randint(1, 9)))}</body></html>"
        share = self.random.choice((0, 0.2, 0.5, 0.7))
        before = [self.part(which) for which in (0, 1, 4, 5, 6) if self.chance(share)]
        behind = [self.part(which) for which in (2, 2, 3, 4, 5, 7, 8) if self.chance(share)]
        self.random.shuffle(before)
        head = f"<head><title>{self.words(2, 9)}</title><script>f()</script></head>"
        return f"<html>{head}<body>{''.join(before)}{self.main()}{''.join(behind)}</body></html>"


def labelled_pages(count: int = PAGES, seed: int = 0) -> list[str]:
    """`count` pages, the same ones for the same seed."""
    return [Composer(seed + i).page() for i in range(count)]
