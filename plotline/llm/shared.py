"""What the text operators share: reading documents, staging tables, word memos."""

from __future__ import annotations

import atexit
import uuid
import weakref
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.functions.plan import broadcast_if_small
from plotline.session import ship_package
from plotline.sources.store import shared_dir

__all__ = ["Memo", "broadcast_if_small", "fold", "read_documents", "ship_package", "stage", "staging_path", "texts"]

#: Folder of this process under each shared folder, removed when the process ends.
_folders: dict[str, str] = {}


def _remove(spark: SparkSession, folder: str) -> None:
    try:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    except Exception:  # the session may have ended first; then there is nothing to remove with
        pass


def staging_path(spark: SparkSession, label: str) -> str:
    """A new path in this process's own folder on the storage that all executors share."""
    root = shared_dir(spark)
    if root not in _folders:
        _folders[root] = f"{root}/text-staging-{uuid.uuid4().hex}"
        atexit.register(_remove, spark, _folders[root])
    return f"{_folders[root]}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    path = staging_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """doc_id and text (null: empty) only, so no other column of the input can clash."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *columns)


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo `folds`."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds if isinstance(doc_id, str) else (
        F.crc32(doc_id.cast("string").cast("binary")) % folds
    )


def without_copies(docs: DataFrame, key: Column, verdicts: DataFrame) -> DataFrame:
    """`docs` without the rows that `verdicts` (doc_id, key, kept; rows of groups only) drops, decided row by row.

    A row is known by its doc_id and its text's key, so texts that share an id are told apart. Of rows that are
    equal in both, one stays.
    """
    # Names that no column of the documents has.
    id_, key_, kept_ = (f"{name}_{uuid.uuid4().hex}" for name in ("id", "key", "kept"))
    marks = verdicts.groupBy(F.col("doc_id").alias(id_), F.col("key").alias(key_))
    marks = marks.agg(F.bool_or("kept").alias(kept_), F.count("*").alias("n")).where(~F.col(kept_) | (F.col("n") > 1))
    marks = stage(marks.drop("n"), "marks")
    same = F.col("doc_id").eqNullSafe(F.col(id_)) & (key == F.col(key_))
    rows = docs.join(broadcast_if_small(marks), same, "left")
    kept = rows.where(F.col(kept_).isNull()).select(*docs.columns)
    if marks.where(kept_).isEmpty():
        return kept
    return kept.unionByName(rows.where(kept_).dropDuplicates([id_, key_]).select(*docs.columns))


class Memo(dict):
    """What a function returned for each word; about `limit` words are held, those not met lately are forgotten first.

    Text repeats few words very often, so most look-ups end here. Call `trim` between documents. Workers are
    used again for later steps, so it also empties the memos of other modules: only one step's words are held at a time.
    """

    _every: list[weakref.ref] = []
    _module = ""

    def __init__(self, function: Callable, limit: int = 300_000):
        super().__init__()
        self.function, self.limit = function, limit
        # Words of the last turn. One that is met again moves to the present turn, the others go when it ends.
        self.earlier: dict = {}
        Memo._every.append(weakref.ref(self))

    def __missing__(self, word):
        value = self.earlier.pop(word, None)
        if value is None:
            value = self.function(word)
        self[word] = value
        return value

    def trim(self) -> None:
        Memo.keep_only(self.function.__module__)
        if len(self) > self.limit // 2:
            self.earlier = dict(self)
            self.clear()

    def forget(self) -> None:
        self.earlier = {}
        self.clear()

    @staticmethod
    def keep_only(module: str) -> None:
        """Empty the memos of all other modules; a step without a memo calls it too, so that it has the room."""
        if Memo._module != module:
            Memo._every = [memo for memo in Memo._every if memo() is not None]
            for other in (memo() for memo in Memo._every):
                if other is not None and other.function.__module__ != module:
                    other.forget()
            Memo._module = module
