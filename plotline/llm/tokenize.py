"""Token ids of whole texts from the tokenizers library, with repeated words encoded once."""

from __future__ import annotations

import functools
import json
import os
import re
import struct

import numpy as np
import regex
from tokenizers import Tokenizer

from plotline.llm.bpe import byte_symbols
from plotline.llm.shared import Memo

#: Letters and digits assigned so long ago that their classes do not depend on a library's Unicode version.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ʯЀ-ҁぁ-ゖァ-ヺ一-龥"
DIGITS = "0-9²³¹¼½¾"
#: Words, and pieces of words, whose ids a worker remembers.
WORDS_HELD = 300_000
VISIBLE = re.compile(r"[!-~]*").fullmatch
#: Texts of these and of ASCII, Latin-1 and dash or quotation characters. Python's patterns
#: count four control characters as white space, which tokenizers do not.
SETTLED = re.compile(rf"[\x00-\x1b\x20-\xff\u2010-\u2027{LETTERS}]*")
#: How byte-level tokenizer files that state no pattern of their own cut such a text into pieces.
BYTE_LEVEL_PIECES = re.compile(
    rf" ?[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{DIGITS}]+| ?[^\s{LETTERS}{DIGITS}]+|\s+(?!\S)|\s+"
)


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextTokenizer:
    """Encodes texts as `Tokenizer.encode(text, add_special_tokens=False)` does.

    Both kinds of tokenizer file supported here cut a text into pieces (letters,
    digits or punctuation) before they merge, so each piece is encoded once and then
    remembered. Files whose words end in a suffix drop white space, so the words
    around it can be remembered as well. Text with special tokens or with characters
    that are not `SETTLED` goes to the library as it is.
    """

    def __init__(self, path: str, words_held: int = WORDS_HELD):
        self.library = Tokenizer.from_file(path)
        self.model = self.library.model
        self.drops_space = bool(getattr(self.model, "end_of_word_suffix", None))
        spec = json.loads(self.library.to_str())
        if self.drops_space:
            self.cut = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        else:
            self.cut = BYTE_LEVEL_PIECES.findall
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)").search
        self.symbols = dict(enumerate(byte_symbols()))
        self.pieces = Memo(self._piece, words_held)
        self.words = Memo(self._word, words_held)

    def _piece(self, piece: str) -> bytes:
        # Visible ASCII characters are their own symbols.
        symbols = piece if VISIBLE(piece) else piece.encode().decode("latin-1").translate(self.symbols)
        ids = [t.id for t in self.model.tokenize(symbols)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if (text.isascii() or SETTLED.fullmatch(text)) and not self.special(text):
            return b"".join(map(self.pieces.__getitem__, self.cut(text.lower())))
        return self._whole(text)

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        self.words.trim()
        self.pieces.trim()
        if self.drops_space:
            return b"".join(map(self.words.__getitem__, text.encode().split()))
        if self.special(text) or not SETTLED.fullmatch(text):
            return self._whole(text)
        return b"".join(map(self.pieces.__getitem__, self.cut(text)))


@functools.cache
def text_tokenizer(path: str, words_held: int = WORDS_HELD) -> TextTokenizer:
    """One tokenizer per worker process and file."""
    return TextTokenizer(path, words_held)
