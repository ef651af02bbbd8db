"""Token-id files: Simple-8b words in pages, written in document order and read back.

A page holds the ids of consecutive documents as one stream, cut into blocks of
`BLOCK` ids. Each 64-bit word has a 4-bit selector and 60 bits for ids of one
width, so small ids share a word. Ids that need over 20 bits are escapes: all
bits of their slot are set and the id itself stands in the page's escape list.
The offset of each block's first word lets a reader decode all blocks of a page
at once with array operations, or any block alone.

Pages are rows of a Parquet dataset, so they live on any storage that Spark
reads, and a write that is interrupted leaves no partial file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotline.llm.shared import broadcast_if_small, texts
from plotline.llm.tokenize import text_tokenizer, tokenizer_file

#: Ids in a word by selector; each takes 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3)
ESCAPE = (1 << 20) - 1
BLOCK = 1024
#: A page is closed at the first document end after so many ids.
PAGE_IDS = 1 << 20

PAGE_SCHEMA = (
    "shard int, start_in_shard bigint, n_ids bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "words binary, block_offsets binary, escapes binary"
)


def encode_page(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Words, block offsets and escapes of a stream of unsigned 32-bit ids."""
    if not len(ids):
        return b"", b"", b""
    blocks = -(-len(ids) // BLOCK)
    escaped = ids >= ESCAPE
    table = np.zeros((blocks, BLOCK + COUNTS[0]), np.uint32)
    table[:, :BLOCK] = np.pad(np.where(escaped, ESCAPE, ids), (0, blocks * BLOCK - len(ids))).reshape(blocks, BLOCK)
    # The most ids that fit in one word from each position on: a running maximum over each count.
    flat = table.ravel()
    best = np.full(flat.size, len(COUNTS) - 1, np.int8)
    highest, width = flat, 1
    for selector in range(len(COUNTS) - 1, -1, -1):
        while width < COUNTS[selector]:
            step = min(width, COUNTS[selector] - width)
            highest = np.maximum(highest, np.append(highest[step:], np.zeros(step, np.uint32)))
            width += step
        np.putmask(best, highest < 1 << (60 // COUNTS[selector]), selector)
    best = best.reshape(table.shape)
    # Walk all blocks side by side, one word at a time.
    lengths = np.full(blocks, BLOCK)
    lengths[-1] = len(ids) - (blocks - 1) * BLOCK
    at, live, starts = np.zeros(blocks, np.int64), np.arange(blocks), []
    taken = np.array(COUNTS)
    while live.size:
        starts.append(live * table.shape[1] + at[live])
        at[live] += taken[best[live, at[live]]]
        live = live[at[live] < lengths[live]]
    start = np.sort(np.concatenate(starts))
    selectors = best.ravel()[start]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, count in enumerate(COUNTS):
        chosen = np.flatnonzero(selectors == selector)
        for slot in range(count):
            words[chosen] |= flat[start[chosen] + slot].astype(np.uint64) << np.uint64(slot * (60 // count))
    offsets = np.searchsorted(start, np.arange(blocks) * table.shape[1])
    return words.astype("<u8").tobytes(), offsets.astype("<u4").tobytes(), ids[escaped].astype("<u4").tobytes()


def decode_page(n_ids: int, words: bytes, block_offsets: bytes, escapes: bytes) -> np.ndarray:
    """The ids that `encode_page` was given."""
    coded, offsets = np.frombuffer(words, "<u8"), np.frombuffer(block_offsets, "<u4").astype(np.int64)
    selectors = (coded >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(np.array(COUNTS)[selectors])
    begins = ends - np.array(COUNTS)[selectors]
    # A block's last word may have unused slots, so positions start anew in each block.
    block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(coded))))
    within = begins - begins[offsets][block]
    table = np.zeros((len(offsets), BLOCK + COUNTS[0]), np.uint32)
    flat, start = table.ravel(), block * table.shape[1] + within
    for selector, count in enumerate(COUNTS):
        chosen = np.flatnonzero(selectors == selector)
        width = 60 // count
        for slot in range(count):
            flat[start[chosen] + slot] = (coded[chosen] >> np.uint64(slot * width)) & np.uint64((1 << width) - 1)
    ids = table[:, :BLOCK].ravel()[:n_ids].copy()
    ids[ids == ESCAPE] = np.frombuffer(escapes, "<u4")
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Encode every text, append `end_id` to each, and write the ids in ascending doc_id order.

    A null or empty text leaves the end id alone. Rows without a doc_id come
    first; rows that share one keep no particular order among themselves.
    `tokenizer` is the path of the tokenizer's file on every worker.
    """
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    end = np.array([end_id], "<u4").tobytes()

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        encoder = text_tokenizer(tokenizer)
        doc_ids, parts, held = [], [], 0

        def page() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = (shard, start, len(ids), doc_ids, [len(p) // 4 for p in parts], *encode_page(ids))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow)], schema=arrow)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                parts.append(encoder.encode(text.as_py()) + end)
                held += len(parts[-1]) // 4
                if held >= PAGE_IDS:
                    yield page()
                    start, doc_ids, parts, held = start + held, [], [], 0
        if parts:
            yield page()

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(PAGE_SCHEMA))
    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pages, PAGE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Each document's ids from the files: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32 and, `with_ids`, ids; the ids count as little-endian unsigned 32-bit integers."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(path)
    # One row per file, so the running sum over them stays small however many ids there are.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = pages.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    starts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                raw = decode_page(page["n_ids"], page["words"], page["block_offsets"], page["escapes"]).tobytes()
                tokens = np.array(page["doc_tokens"], np.int64)
                ends = np.cumsum(tokens)
                own = [raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), tokens.tolist())]
                columns = [
                    pa.array(page["doc_ids"], pa.int64()),
                    pa.array(page["shard_start"] + page["start_in_shard"] + ends - tokens),
                    pa.array(tokens),
                    pa.array([zlib.crc32(ids) for ids in own], pa.int64()),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: 4 + with_ids]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(own, pa.binary())] * with_ids, names)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return pages.join(broadcast_if_small(starts), "shard").mapInArrow(documents, schema)
