"""The pipeline and its dropping stages on repeated rows, shared ids, nulls and empty tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

WORDS = "river stone green walks mill the of garden light over under bridge old wheel water turns high still field road".split()
SCHEMA = "doc_id bigint, text string, source string, _key string"


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n)).capitalize() + "."


def nearly(text):
    return text.replace(text.split()[7], "changed", 1)


ROWS = [
    (1, prose(1)),
    (1, prose(1)),  # the same row again
    (2, prose(2)),
    (2, prose(3)),  # another text under the same id
    (3, prose(1)),  # a copy of 1
    (3, prose(4)),  # a unique text whose id is also that of a copy
    (5, nearly(prose(2))),
    (5, prose(5)),  # a unique text whose id is also that of a near copy
    (None, prose(6)),
    (None, prose(7)),
    (None, prose(6)),
    (8, None),
    (9, ""),
]
UNIQUE = {prose(seed) for seed in range(1, 8)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*row, "s", "x") for row in ROWS], SCHEMA).write.parquet(f"{path}/documents.parquet")
    good = [(i, 1, 0) for i in (1, 2)]
    spark.createDataFrame(good, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(df):
    return sorted(row["text"] or "" for row in df.collect())


def test_good_documents_stay(spark, docs, folder):
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns and texts(kept) == texts(docs)


def test_one_copy_of_each_text_stays(spark, docs, folder):
    kept = corpus_pipeline.keep_one_copy(spark, docs, folder)
    assert kept.columns == docs.columns
    assert texts(kept) == sorted({text or "" for _, text in ROWS})
    assert {row["doc_id"] for row in kept.collect() if row["text"] == prose(1)} == {1}


def test_one_text_of_each_group_stays(spark, docs, folder):
    kept = texts(corpus_pipeline.keep_one_version(spark, docs, folder))
    assert kept == sorted(UNIQUE | {""})


@pytest.mark.parametrize("stage", [step for _, step in corpus_pipeline.STAGES[:-1]])
def test_empty_tables(spark, docs, folder, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline_loses_no_unique_text(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    ends = packed.where("start + length = doc_tokens").count()
    assert ends == len(UNIQUE) + 1
