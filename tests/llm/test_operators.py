"""Text operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import base64
import hashlib
import json
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plotline.llm import exact_duplicates, host_rules, language_model, near_duplicates, packing, quality, secret_scan
from plotline.llm import token_files, toxicity
from plotline.llm.bpe import encode_and_decode
from plotline.llm.shared import Memo, staging_path
from plotline.llm.tokenize import TextTokenizer

WORDS = ["river", "Stone", "café", "green.", "walks", "don't", "über", "42", "mill", "the", "a", "of", "garden,", "light"]
SCHEMA = "doc_id bigint, text string, source string, words int, n bigint, score string"


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(text: str, seed: int) -> str:
    words = text.split()
    words[seed % len(words)] = f"changed{seed}"
    return " ".join(words)


TEXTS = {
    1: None,
    2: "",
    3: " \n\t",
    4: sentence(4, 300),
    5: edited(sentence(4, 300), 7),
    6: sentence(4, 300).replace(" ", "  \n", 3),
    7: "two words",
    8: "two words",
    9: "one x \u0085 <|endoftext|> aaaaaaaaaaaa 👍🏽",
    10: sentence(10, 60_000),
    11: sentence(11, 80) + "\n" + sentence(11, 80),
    12: "stupid idiot " + sentence(12, 60) + " you worthless clown",
    None: sentence(13, 90),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "host" if (k or 0) % 2 else None, 1, 2, "x") for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {row["doc_id"]: row for row in rows}


def library_ids(name: str) -> dict:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {k: library.encode(t or "", add_special_tokens=False).ids for k, t in TEXTS.items()}


def test_encoding_equals_the_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, expected = by_id(encode_and_decode(docs)), library_ids("word_bpe_49k.json")
    for doc_id, ids in expected.items():
        row = found[doc_id]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert row["ids_sha256"] == hashlib.sha256(row["ids"]).hexdigest()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_equal_whole_texts(name):
    encoder, draw = TextTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)), random.Random(3)
    parts = ["'s", "'S", "'re", "!'", "a", "Bc", "the", "12", "²", "_", ".", "-", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0",
             "é", "e\u0301", "ſ", "Ж", "語", "٣", "😀", "\x00", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_frequent_words_stay_in_memory():
    asked = []
    memo = Memo(lambda word: asked.append(word) or word, limit=100)
    for i in range(1000):
        assert memo["often"] == "often" and memo[i] == i
        memo.trim()
        assert len(memo) + len(memo.earlier) <= 103
    assert asked.count("often") == 1


def test_tokenizers_hold_no_more_words_than_told():
    encoder = TextTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), words_held=100)
    for i in range(1000):
        encoder.encode(f"word{i} again")
    assert max(len(memo) + len(memo.earlier) for memo in (encoder.words, encoder.pieces)) < 110


def test_pages_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 1023, 1024, 1025, 70_000):
        for top in (2, 900, 50_257, 1 << 32):
            ids = rng.integers(0, top, n, dtype=np.uint32)
            ids[: n // 3] %= 5
            assert (token_files.decode_page(n, *token_files.encode_page(ids)) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, docs):
    path = staging_path(spark, "test")
    token_files.write_token_files(docs, path)
    found, expected = by_id(token_files.read_token_files(spark, path)), library_ids("byte_bpe_50k.json")
    start = 0
    for doc_id in sorted(expected, key=lambda k: -1 if k is None else k):
        row, ids = found[doc_id], [*expected[doc_id], 0]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_packing_places_every_id_once(docs):
    pieces = packing.pack(docs).toPandas()
    sequences = pieces.groupby("sequence_id")
    for _, sequence in sequences:
        ordered = sequence.sort_values("offset")
        assert (ordered["offset"] == ordered["length"].cumsum() - ordered["length"]).all()
        total = int(ordered["length"].sum())
        assert total == ordered["context"].iloc[0] and total & (total - 1) == 0 and total <= 2048
    for doc_id, ids in library_ids("word_bpe_49k.json").items():
        own = pieces[pieces["doc_id"].isna() if doc_id is None else pieces["doc_id"] == doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == [*ids, 1]
        assert [zlib.crc32(part) for part in own["ids"]] == own["ids_crc32"].tolist()


def test_exact_copies(docs):
    found = by_id(exact_duplicates.deduplicate(docs))
    normal = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t in TEXTS.items()}
    for doc_id, text in normal.items():
        copies = [k for k, t in normal.items() if t == text]
        row = found[doc_id]
        assert row["group_size"] == len(copies)
        assert row["keep_id"] == min((k for k in copies if k is not None), default=None)
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_fuse_filter_never_misses():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 50, 5_000):
        keys = rng.integers(-(2**63), 2**63 - 1, n)
        made = exact_duplicates.FuseFilter.build(keys)
        assert made.contains(keys).all()
        assert made.contains(rng.integers(-(2**63), 2**63 - 1, 20_000)).mean() < 0.01


def test_near_copies(docs):
    found = by_id(near_duplicates.near_duplicates(docs))
    assert {found[k]["class_id"] for k in (4, 5, 6)} == {4}
    assert {found[k]["class_id"] for k in (1, 2, 3)} == {1}
    assert found[8]["class_id"] == 7 and not found[8]["kept"]
    assert all(found[k]["class_size"] == 1 for k in (9, 10, 11, 12, None))


def test_every_similar_pair_shares_a_group(spark):
    """Chains, families of edited copies, and texts around one long passage, against all pairs."""
    rng = random.Random(5)

    def prose(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    def changed(words, edits):
        words = list(words)
        for at in rng.sample(range(len(words)), edits):
            words[at] = f"e{rng.randrange(10**9)}"
        return words

    made = []
    for _ in range(12):  # copies of a leader, and copies of such a copy that are too far from the leader
        leader = prose(200)
        copies = [changed(leader, 2) for _ in range(10)]
        made += [leader, *copies, *(changed(copy, 3) for copy in copies[:4])]
    passage = prose(150)
    made += [passage + prose(rng.randrange(25, 60)) for _ in range(120)]  # mostly just below the threshold
    made += [changed(text, 1) for text in made[-20:]]
    chain = [prose(120)]
    for _ in range(15):
        chain.append(changed(chain[-1], 2))
    made += chain

    rows = [(i, " ".join(words)) for i, words in enumerate(made)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in made]
    group = list(range(len(made)))
    similar = 0
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both >= 0.8 * (len(a) + len(sets[j]) - both) - 1e-9:
                similar += 1
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    assert similar > 300
    assert [row["class_id"] for row in sorted(found)] == group


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    elements = rng.integers(0, 2**63, 900).astype(np.uint64)
    first, second = rng.uniform(0.1, 4, (2, 900))
    made = near_duplicates.dart_signatures([elements, elements], 4096, [first, second])
    assert abs((made[0] == made[1]).mean() - np.minimum(first, second).sum() / np.maximum(first, second).sum()) < 0.04


def test_rules_equal_counting(docs):
    found = by_id(host_rules.apply_rules(docs))
    for doc_id, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (row["n_repeat_words"], row["n_dup_lines"]) == (len(covered), len(lines) - len(set(lines)))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_hosts_set_the_softer_limits(spark):
    def text(i, symbols):
        return " ".join([*(f"w{i}x{k}" for k in range(100 - symbols)), *(f"#{k}" for k in range(symbols))])

    # Symbols per 100 words: most documents of one host are far over the limit of 30, hardly any of the other.
    rows = [(i, text(i, 80 if i % 10 < 7 else 5), "bad") for i in range(200)]
    rows += [(i, text(i, 80 if i % 50 == 0 else 5), "good") for i in range(200, 1000)]
    rows += [(1000, text(1000, 25), "bad"), (1001, text(1001, 25), "good"), (1002, text(1002, 35), "bad"), (1003, text(1003, 35), "good")]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = {row["doc_id"]: row for row in host_rules.apply_rules(made).collect()}
    assert [found[i]["kept"] for i in (1000, 1001, 1002, 1003)] == [False, True, False, True]
    assert not found[200]["kept"] and found[201]["kept"] and not found[0]["kept"] and found[8]["kept"]


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


def test_secret_scan_releases_words_of_earlier_steps():
    near_duplicates.shingles(b"made up words of an earlier step")
    assert near_duplicates._words
    texts = pa.array(["token: abcdefghijkl", None, "plain"] * 200)  # made up for the test
    found = secret_scan.for_each(secret_scan.redact_text, texts, pa.string())
    assert not near_duplicates._words
    assert found.to_pylist() == ["[secret]", None, "plain"] * 200


def test_secrets_are_confirmed_by_structure():
    # Keys and tokens invented for the test: the right structure around meaningless numbers.
    key = der(0x30, der(2, b"\0") + der(2, bytes(range(1, 120))) + der(2, b"\1\0\1"))
    token = ".".join(base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=") for p in ({"alg": "HS256"}, {"a": 1}))

    def kinds(text):
        return [span[0] for span in secret_scan.find_spans(text)]

    assert kinds(base64.b64encode(key).decode()) == ["key"]
    assert kinds(base64.b64encode(key[:-1] + b"xx").decode()) == []
    assert kinds(key.hex()) == ["hex", "key"]
    assert kinds(f"-----BEGIN PRIVATE KEY-----\n{base64.b64encode(key).decode()}\n-----END PRIVATE KEY-----")[0] == "pem"
    lines = "\n".join(re.findall(".{1,64}", base64.b64encode(key).decode()))
    file = f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----\n"
    for escaped in (json.dumps({"private_key": file}), json.dumps(json.dumps([file])), f'KEY="{file.encode("unicode_escape").decode()}"'):
        assert "pem" in kinds(escaped)
        assert lines[-20:] not in secret_scan.redact_text(escaped)
    assert secret_scan.redact_text(f"client-key-data: {base64.b64encode(file.encode()).decode()}\n") == "client-key-data: [secret]\n"
    assert kinds(base64.b64encode(file.replace("PRIVATE", "PUBLIC").encode()).decode()) == []
    assert kinds(f"é {token}.c2ln") == ["token"] and kinds("eyJhbGciOiJ4.e30.x") == []
    assert secret_scan.find_spans('é API_KEY = "abcdefghijkl"') == [("assign", 2, 25)]
    assert kinds("token: short password=123456789012 AKIA" + "A1" * 7) == ["assign", "access"]
    assert secret_scan.redact_text("my secret: abcdefghijklmn.") == "my [secret]"
    assert kinds(None) == [] and secret_scan.redact_text(None) is None


def test_word_frequencies_and_normalised_model(docs):
    found = by_id(language_model.score_documents(docs))
    words = {k: [*(t or "").encode().lower().split(), b"\n"] for k, t in TEXTS.items()}
    train = Counter(w for k, own in words.items() if k is None or zlib.crc32(str(k).encode()) % 7 != 2 for w in own)
    total = sum(train.values())
    for doc_id, own in words.items():
        row = found[doc_id]
        expected = sum(math.log10((train[w] + 1) / (total + len(train) + 1)) for w in own)
        assert row["base_score"] == pytest.approx(expected, rel=1e-9)
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(train[w] > 0 for w in own))
    counts = np.zeros((6, 6))
    counts[[0, 1, 2], [1, 2, 0]] = 50
    table = language_model.fit_log_bilinear(counts)
    assert (10**table).sum(1) == pytest.approx(np.ones(6))
    assert (table[[0, 1, 2], [1, 2, 0]] > np.log10(0.7)).all()


def test_quality_and_toxicity_on_held_out_rows(spark):
    rows, labels = [], []
    for i in range(600):
        poor, toxic = i % 5 == 0, i % 7 == 0
        text = sentence(i, 120)
        text = " ".join(w.upper() + "!!" for w in text.split()) if poor else text
        rows.append((i, text + (" you stupid idiot, worthless trash" if toxic else ""), "s", 0, 0, ""))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    for scored, label in ((quality.score_quality(docs, marks), 1), (toxicity.score_toxicity(docs, marks), 2)):
        held_out = [row for row in scored.collect() if row["held_out"]]
        assert len(held_out) > 80
        assert np.mean([row["predicted"] == labels[row["doc_id"]][label] for row in held_out]) > 0.95


def test_toxic_words_are_learned_from_the_texts_alone(spark):
    # Languages and insults are made up: each language has insults of its own, which clean texts hold now and then.
    rows, labels = [], []
    for i in range(900):
        toxic, lang = i % 9 == 0, "ab"[i % 2]
        words = [word if lang == "a" else f"{word}o" for word in sentence(i, 120).split()]
        insult = {"a": "zorb", "b": "quim"}[lang]
        for k in range(6 if toxic else i % 7 == 0):
            words[10 + 15 * k] = f"{insult}{WORDS[(i + k) % 6].lower()}"
        rows.append((i, " ".join(words), lang, "s"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    marks = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, marks).collect()
    held_out = [row for row in scored if row["held_out"]]
    assert len(held_out) > 100
    assert all(row["predicted"] == labels[row["doc_id"]][1] for row in held_out)
    # Nothing but the text is read for a score.
    renamed = docs.selectExpr("doc_id", "text", "'c' AS lang", "cast(doc_id AS string) AS source")
    assert {(r["doc_id"], r["score"]) for r in toxicity.score_toxicity(renamed, marks).collect()} == {(r["doc_id"], r["score"]) for r in scored}


def test_empty_tables(spark, no_docs):
    marks = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    path = staging_path(spark, "none")
    token_files.write_token_files(no_docs, path)
    for result in (
        token_files.read_token_files(spark, path),
        packing.pack(no_docs),
        encode_and_decode(no_docs),
        exact_duplicates.deduplicate(no_docs),
        near_duplicates.near_duplicates(no_docs),
        host_rules.apply_rules(no_docs),
        secret_scan.find_secrets(no_docs),
        language_model.score_documents(no_docs),
        quality.score_quality(no_docs, marks),
        toxicity.score_toxicity(no_docs, marks),
    ):
        assert result.count() == 0
