"""Pack documents into training sequences of several context sizes, without padding.

Each task packs the documents it reads:

1. Whole windows of the longest context are cut from long documents. What is
   left of each document is routed to the smallest context size that holds it.
2. Contexts are packed from the longest down. A window takes its tier's longest
   piece, then the largest pieces that still fit, also from shorter tiers; when
   none fits, a shorter piece is cut to close the gap.
3. The windows of one context size are dealt to step groups so that each group
   has as many tokens and about the same attention cost (the sum of squared
   piece lengths).

Pieces that fill no window wait for the task's next documents. At the end of a
task they go to windows of ever smaller powers of two, so nothing is padded.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from plotline.llm.shared import texts
from plotline.llm.tokenize import text_tokenizer, tokenizer_file

CONTEXTS = (256, 512, 1024, 2048)
#: Ids a task gathers before it packs them.
POOL_IDS = 1 << 22
STEP_TOKENS = 1 << 16
#: Ids that leave a task at once.
BATCH_IDS = 1 << 18
#: Words, and pieces of words, whose ids a worker remembers: about 250 MB.
WORDS_HELD = 1_000_000

#: doc_id, first id, ids as bytes, ids of the document, running number that breaks ties.
Piece = tuple
#: A window's context size and its pieces.
Window = tuple[int, list[Piece]]


class Pool:
    """Pieces by length, from which windows are filled."""

    def __init__(self, pieces: list[Piece]):
        self.held = sorted((len(p[2]) // 4, i, p) for i, p in enumerate(pieces))
        self.made, self.tokens = len(pieces), sum(entry[0] for entry in self.held)

    def take(self, most: int) -> Piece | None:
        """The longest piece of at most `most` ids."""
        at = bisect.bisect_left(self.held, (most + 1,))
        if not at:
            return None
        length, _, piece = self.held.pop(at - 1)
        self.tokens -= length
        return piece

    def cut(self, length: int) -> Piece:
        """The first `length` ids of the shortest piece, all of which are longer; the rest stays."""
        _, _, (doc_id, start, ids, total) = self.held.pop(0)
        rest = (doc_id, start + length, ids[4 * length :], total)
        bisect.insort(self.held, (len(rest[2]) // 4, self.made, rest))
        self.made, self.tokens = self.made + 1, self.tokens - length
        return doc_id, start, ids[: 4 * length], total

    def window(self, context: int) -> Window:
        """A full window; the pool must hold as many ids."""
        pieces, gap = [], context
        while gap:
            piece = self.take(gap) or self.cut(gap)
            pieces.append(piece)
            gap -= len(piece[2]) // 4
        return context, pieces


def fill_tiers(pieces: list[Piece], contexts: tuple[int, ...]) -> tuple[list[Window], list[Piece]]:
    """All windows that the pieces fill, and the pieces left over."""
    longest, windows, rests = contexts[-1], [], []
    for doc_id, start, ids, total in pieces:
        whole = len(ids) // 4 // longest * longest
        for at in range(0, whole, longest):
            windows.append((longest, [(doc_id, start + at, ids[4 * at : 4 * (at + longest)], total)]))
        if len(ids) // 4 > whole:
            rests.append((doc_id, start + whole, ids[4 * whole :], total))
    pool = Pool(rests)
    for i in range(len(contexts) - 1, -1, -1):
        below = contexts[i - 1] if i else 0
        # A tier is packed while one of its own pieces is left: the longest in the pool.
        while pool.tokens >= contexts[i] and pool.held[-1][0] > below:
            windows.append(pool.window(contexts[i]))
    return windows, [entry[2] for entry in pool.held]


def fill_rest(pieces: list[Piece]) -> list[Window]:
    """The last pieces in windows of powers of two, the largest first."""
    pool, windows = Pool(pieces), []
    while pool.tokens:
        windows.append(pool.window(1 << (pool.tokens.bit_length() - 1)))
    return windows


def deal_steps(windows: list[Window], step_tokens: int, first: int) -> list[tuple[int, Window]]:
    """Windows with their step groups, numbered from `first`; a group has one context size."""
    dealt = []
    for context in sorted({w[0] for w in windows}):
        tier = [w for w in windows if w[0] == context]
        tier.sort(key=lambda w: -sum(len(p[2]) ** 2 for p in w[1]))
        groups = -(-len(tier) * context // step_tokens)
        for i, window in enumerate(tier):
            # There and back again, so that no group gets all the costly windows.
            turn, place = divmod(i, groups)
            dealt.append((first + (place if turn % 2 == 0 else groups - 1 - place), window))
        first += groups
    return dealt


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 1,
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = STEP_TOKENS,
    with_ids: bool = True,
    words_held: int = WORDS_HELD,
) -> DataFrame:
    """Pack every document's ids, `end_id` appended, into windows of the given context sizes.

    Returns one row per piece: doc_id, start (its document's ids before it),
    length, ids_crc32, doc_tokens, sequence_id, offset (in the sequence),
    context (the sequence's length), step_group and, `with_ids`, ids as
    little-endian unsigned 32-bit integers. A null or empty text is its end id
    alone; repeated rows are packed as documents of their own. Context sizes are
    powers of two in ascending order. `tokenizer` is a path on every worker. With fewer
    `words_held` workers need less memory and more time.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers are unique across tasks; a task that is run again makes the same ones.
        sequence = step = TaskContext.get().partitionId() << 40
        encoder, waiting, held = text_tokenizer(tokenizer, words_held), [], 0

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * len(names)
            kinds = [pa.int64()] * 9 + [pa.binary()] * with_ids
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        def rows(windows: list[Window]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, step
            out, gathered = [], 0
            for group, (context, pieces) in deal_steps(windows, step_tokens, step):
                offset = 0
                for doc_id, start, ids, total in pieces:
                    row = (doc_id, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset, context, group)
                    out.append(row + (ids,) * with_ids)
                    offset += len(ids) // 4
                sequence, step, gathered = sequence + 1, max(step, group + 1), gathered + context
                if gathered >= BATCH_IDS:
                    yield batch_of(out)
                    out, gathered = [], 0
            yield batch_of(out)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                waiting.append((doc_id, 0, ids, len(ids) // 4))
                held += len(ids) // 4
                if held >= POOL_IDS:
                    windows, waiting = fill_tiers(waiting, contexts)
                    held = sum(len(p[2]) // 4 for p in waiting)
                    yield from rows(windows)
        windows, waiting = fill_tiers(waiting, contexts)
        yield from rows(windows + fill_rest(waiting))

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step_group"]
    names += ["ids"] * with_ids
    schema = ", ".join(f"{name} {'binary' if name == 'ids' else 'bigint'}" for name in names)
    return texts(docs).mapInArrow(run, schema)
