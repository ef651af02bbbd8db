"""Find secrets in texts, and confirm encoded ones by their structure.

Three patterns find assigned credentials, cloud access keys and long hex
strings. Longer encoded strings are reported only if what they encode has the
form of a secret: private keys whose nested DER lengths add up, OpenSSH keys
whose length-prefixed fields do, and signed tokens whose header names an algorithm.
Private keys are also found in PEM text with escaped line ends, as in JSON, and in
PEM files that are encoded as a whole, as in cluster settings.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import struct
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.llm.shared import Memo, ship_package

#: Texts that are held as Python strings at once.
CHUNK = 256
SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "pem", "token", "key")

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
MIN_VALUE = 12
# A run that is long enough is found whole, so the length can be part of these patterns.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

PEM = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[^-]|-(?!----))*)-----END \1-----")
#: Line ends written as an escape, and slashes escaped as in JSON; base64 has no backslash.
ESCAPES = re.compile(r"\\+[nr]?")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{64,}={0,2}")
HEX_DIGITS = re.compile(r"(?:[0-9a-fA-F]{2})+")
OPENSSH = b"openssh-key-v1\0"


def decode_base64(text: str) -> bytes | None:
    """Standard or URL-safe base64, padded or not; None if it is neither."""
    text = text.rstrip("=").translate({45: "+", 95: "/"})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER item in `data`, or None if their lengths do not add up to it."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length > 0x80:
            size = length & 0x7F
            length, at = int.from_bytes(data[at : at + size], "big"), at + size
        elif length == 0x80:
            return None
        if at + length > len(data):
            return None
        items.append((tag, data[at : at + length]))
        at += length
    return items


def is_private_key(data: bytes) -> bool:
    """Whether the bytes have the structure of a private key, in DER or OpenSSH form."""
    if data.startswith(OPENSSH):
        at, fields = len(OPENSSH), 0
        while fields < 3 and at + 4 <= len(data):  # cipher, key derivation and its options
            at += 4 + struct.unpack_from(">I", data, at)[0]
            fields += 1
        return fields == 3 and at < len(data)
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_items(outer[0][1])
    # A version number comes first, then the key's numbers, an algorithm or the key itself.
    return bool(inner) and len(inner) >= 3 and inner[0][0] == 0x02 and len(inner[0][1]) == 1 and all(
        tag != 0x30 or der_items(content) is not None for tag, content in inner
    )


def private_pem_spans(text: str) -> list[tuple[int, int]]:
    """Where the text holds private keys in PEM form."""
    spans = []
    if "-----BEGIN " in text:
        for m in PEM.finditer(text):
            body = "".join(line for line in ESCAPES.sub("\n", m[2]).split() if ":" not in line)
            if "ENCRYPTED" in m[1] + m[2] or is_private_key(decode_base64(body) or b""):
                spans.append(m.span())
    return spans


def is_signed_token(header: str) -> bool:
    """Whether the first part of a token is a JSON object that names its algorithm."""
    try:
        fields = json.loads(decode_base64(header) or b"")
    except ValueError:
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, by start and then kind."""
    text = text or ""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("pem", *span) for span in private_pem_spans(text)]
    if "eyJ" in text:
        spans += [("token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[1])]
    for m in ENCODED.finditer(text):
        decoded = [decode_base64(m[0])]
        if HEX_DIGITS.fullmatch(m[0]):
            decoded.append(bytes.fromhex(m[0]))
        if any(data and (is_private_key(data) or private_pem_spans(data.decode("latin-1"))) for data in decoded):
            spans.append(("key", *m.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def redact_text(text: str | None) -> str | None:
    """The text with each secret, or overlapping secrets together, replaced by `[secret]`."""
    parts, at = [], 0
    for _, start, end in find_spans(text):
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def for_each(function: Callable, texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """What the function returns for each text, a few texts at a time."""
    Memo.keep_only(__name__)
    starts = range(0, len(texts), CHUNK)
    parts = [pa.array([function(text.as_py()) for text in texts[i : i + CHUNK]], kind) for i in starts]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans, an array of (kind, start, end), for every input row.

    Null and empty texts have no spans; whole texts are searched, however long.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def search(text: pa.Array) -> pa.Array:
        return for_each(lambda value: [dict(zip(("kind", "start", "end"), span)) for span in find_spans(value)], text, SPANS)

    return docs.select("doc_id", search("text").alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with their secrets replaced; n_chars, if there, follows. Null texts stay null."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def replace(text: pa.Array) -> pa.Array:
        return for_each(redact_text, text, pa.string())

    clean = docs.withColumn("text", replace("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean
