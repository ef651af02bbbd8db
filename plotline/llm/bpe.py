"""Exact byte-pair encoding by dynamic programming over prefixes, and its decoding.

Byte-pair encoding has a useful property: every prefix of a word has exactly one
last token, and cutting that token off leaves a prefix that is encoded as it
would be on its own. So a word is encoded from left to right in one sweep:

1. an automaton with suffix links over the vocabulary lists the tokens that end
   at each position;
2. of these, the one that is compatible with the last token of the prefix before
   it is stored. Two tokens are compatible if no merge ever crosses the border
   between them, which their merge histories along the border tell;
3. the stored tokens are followed back from the end of the word.

The tokenizer's file must hold a lower-casing BPE model whose words end in a
suffix. Texts that name a special token get its id, as the tokenizers library
gives it.
"""

from __future__ import annotations

import functools
import hashlib
import json
import math
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from plotline.llm.shared import Memo, texts

#: A word's last symbol carries its end; here it is the symbol shifted by this much.
END_SHIFT = 0x1000
#: Pairs of tokens that are remembered as compatible or not; a worker starts anew beyond that.
PAIRS_HELD = 1_000_000


def byte_symbols() -> list[str]:
    """The symbol of each byte: printable Latin-1 characters stand for themselves,
    the others for the characters from 256 on, in order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PrefixEncoder:
    """Encodes single words with the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.tokens = {i: token for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: token for token, i in self.special.items()})
        self.ids = {self._inner(token): i for token, i in model["vocab"].items() if token not in self.special}
        self.ranks = {tuple(map(self._inner, pair)): rank for rank, pair in enumerate(model["merges"])}
        self.symbols = byte_symbols()
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self._spines: dict[str, tuple | None] = {}
        self._compatible: dict[tuple[str, str], bool] = {}
        self.known = Memo(self.encode_word, 400_000)

    def _inner(self, token: str) -> str:
        """A token with its end mark folded into the last symbol, so each symbol is one character."""
        if not token.endswith(self.suffix) or token == self.suffix:
            return token
        token = token[: -len(self.suffix)]
        return token[:-1] + chr(ord(token[-1]) + END_SHIFT)

    def _border(self, token: str) -> tuple | None:
        """How a token's right and left borders grow: lists of (piece, rank of the merge that
        absorbs it). None if merging never makes this token from its symbols."""
        if token not in self._spines:
            pieces = list(token)
            right, left = [], []
            while len(pieces) > 1:
                rank, at = min((self.ranks.get(pair, math.inf), i) for i, pair in enumerate(zip(pieces, pieces[1:])))
                if rank == math.inf:
                    break
                if at == len(pieces) - 2:
                    right.append((pieces[-1], rank))
                if at == 0:
                    left.append((pieces[0], rank))
                pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
            whole = len(pieces) == 1
            self._spines[token] = (right + [(token, math.inf)], left + [(token, math.inf)]) if whole else None
        return self._spines[token]

    def compatible(self, first: str, second: str) -> bool:
        """Whether `first` and `second` stay two tokens when they stand side by side."""
        key = (first, second)
        known = self._compatible.get(key)
        if known is None:
            known = self._compatible[key] = self._stay_apart(self._border(first)[0], self._border(second)[1])
        return known

    def _stay_apart(self, left_side: list, right_side: list) -> bool:
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left_side[i], right_side[j]
            across = self.ranks.get((a, b), math.inf)
            # Of equal merges the leftmost comes first, so a tie is won on the left only.
            if across < a_ends and across <= b_ends and across < math.inf:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_symbols(self, word: str) -> list[int]:
        """Ids of one word, given as symbols with the end mark folded in."""
        last: list[str | None] = [None] * (len(word) + 1)
        for end, token in self.automaton.iter(word):
            start = end + 1 - len(token)
            if last[end + 1] is None and self._border(token) is not None:
                before = last[start]
                if start == 0 or before is not None and self.compatible(before, token):
                    last[end + 1] = token
        ids, at = [], len(word)
        while at:
            ids.append(self.ids[last[at]])
            at -= len(last[at])
        return ids[::-1]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word as the tokenizer's pattern cuts it."""
        symbols = [self.symbols[b] for b in word.encode()]
        symbols[-1] = chr(ord(symbols[-1]) + END_SHIFT)
        return self.encode_symbols("".join(symbols))

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a text without special tokens."""
        piece = unicodedata.normalize("NFC", piece)
        piece = piece.lower() if piece.isascii() else "".join(c.lower() for c in piece)
        self.known.trim()
        if len(self._compatible) > PAIRS_HELD:
            self._compatible.clear()
        return [i for word in self.words.findall(piece) for i in self.known[word]]

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for found in self.specials.finditer(text):
            ids += [*self.encode_piece(text[at : found.start()]), self.special[found.group()]]
            at = found.end()
        return ids + self.encode_piece(text[at:])

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces, as for a tokenizer whose file names no decoder."""
        return " ".join(self.tokens[i] for i in ids)


@functools.cache
def _memo(path: str) -> Memo:
    """Per worker process: for each white-space separated word, its ids and its decoded tokens."""
    encoder = PrefixEncoder(path)

    def both(word: bytes) -> tuple[bytes, bytes]:
        ids = encoder.encode(word.decode())
        # A word may leave no token, for example a lone no-break space.
        return np.array(ids, "<u4").tobytes(), (encoder.decode(ids) + " ").encode() if ids else b""

    return Memo(both, 400_000)


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None, outputs: bool = True) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8), and with
    `outputs` also ids (those bytes) and decoded. A null or empty text has no
    tokens; repeated rows each get their own row. `tokenizer` is the path of the
    tokenizer's file, which every worker must be able to read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _memo(path)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                # White space separates words for the model too, so words can be encoded one by one.
                pairs = list(map(memo.__getitem__, text.as_py().split()))
                ids = b"".join([p[0] for p in pairs])
                decoded = b"".join([p[1] for p in pairs])[:-1]
                digests = (hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())
                rows.append((len(ids) // 4, *digests, *((ids, decoded.decode()) if outputs else ())))
                memo.trim()
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", *names]
            )

    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["ids", "decoded"] * outputs
    types = [pa.int64(), pa.string(), pa.string()] + [pa.binary(), pa.string()] * outputs
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    source = texts(docs)
    source = source.select("doc_id", source.text.cast("binary").alias("text"))
    return source.mapInArrow(run, schema + ", ids binary, decoded string" * outputs)
