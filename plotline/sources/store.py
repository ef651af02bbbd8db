"""Tables whose versions are switched in one step by the catalog.

Overwriting a Parquet folder while a plan still reads it destroys the data, so files are never
changed: every write goes to a new folder. What a table holds at present is a view in the
catalog over the folders in question. Replacing the view is one step, so a reader
sees the table before or after a change and nothing in between.

A table may be divided into parts by a hash of its key. A merge then reads and writes only
the parts that it touches; the new view joins their new folders with the old ones of all others.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints.

    Taken from the session (`spark.checkpoint.dir`, or the context's checkpoint
    folder). A local-mode session without the setting gets a fresh folder under
    its warehouse; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set for this session")
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shared-{uuid.uuid4().hex[:12]}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def default_store(spark: SparkSession) -> "TableStore":
    """The table store under the session's shared folder."""
    return TableStore(spark, f"{shared_dir(spark)}/plotline-tables")


#: Parts of a divided table. A small import leaves more of them alone if there are many.
PARTS = 64
#: Physical column that names a row's part.
PART = "_part"
#: Properties of a table's view: the root of its store, and the folder of each part.
_ROOT, _FOLDER = "store.root", "store.folder."


def part_of(keys: list[str], parts: int = PARTS) -> Column:
    """The part that a row with these keys belongs to."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Named tables of Parquet files under one root folder, each a view in the catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str = "plotline"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._staged: list[str] = []

    def new_version_path(self, name: str) -> str:
        """A fresh, unused folder for table `name`."""
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/{name}/v-{stamp}-{uuid.uuid4().hex[:12]}"

    def properties(self, name: str) -> dict[str, str]:
        """What the catalog notes about table `name`; empty if there is none.

        Raises when the catalog holds something of that name that is not this store's.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            return {}
        found = {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES `{self.database}`.`{name}`").collect()}
        if found.get(_ROOT) != self.root:
            raise RuntimeError(f"table {self.database}.{name} is not owned by the store at {self.root}")
        return found

    def folders(self, name: str) -> dict[int, str]:
        """The folder, below the table's own, of each part; an undivided table is part 0."""
        found = self.properties(name)
        return {int(key.removeprefix(_FOLDER)): value for key, value in found.items() if key.startswith(_FOLDER)}

    def switch(self, name: str, folders: dict[int, str], columns: list[str], notes: dict[str, str] | None = None) -> None:
        """Let table `name` consist of these folders and show these columns, from one moment to the next."""
        properties = {_ROOT: self.root, **{f"{_FOLDER}{part}": folder for part, folder in folders.items()}, **(notes or {})}
        listed = ", ".join(f"{_quoted(key)} = {_quoted(value)}" for key, value in properties.items())
        chosen = ", ".join(f"`{column}`" for column in columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` TBLPROPERTIES ({listed}) "
            f"AS SELECT {chosen} FROM parquet.`{self._path(name, folders)}`"
        )

    def _path(self, name: str, folders: dict[int, str]) -> str:
        chosen = sorted(set(folders.values()))
        return f"{self.root}/{name}/" + (chosen[0] if len(chosen) == 1 else "{" + ",".join(chosen) + "}")

    def read(self, name: str) -> DataFrame:
        """Table `name` as it is now; a later switch does not change the result."""
        if not self.properties(name):
            raise KeyError(f"table {name} has no version under {self.root}")
        return self.spark.table(f"`{self.database}`.`{name}`")

    def publish(self, df: DataFrame, name: str, order: list[str] | None = None) -> DataFrame:
        """Replace table `name` by df, and return it as read back.

        With `order` rows are sorted by these columns over all files, so that filters on them skip most of the data.
        """
        self.properties(name)
        path = self.new_version_path(name)
        rows = df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
        rows.write.mode("errorifexists").parquet(path)
        self.switch(name, {0: path.rpartition("/")[2]}, df.columns)
        return self.spark.read.parquet(path)

    def publish_parts(
        self, df: DataFrame, name: str, keys: list[str], parts: int = PARTS, hidden: list[str] | None = None
    ) -> DataFrame:
        """Replace table `name` by df, divided by a hash of its keys. Columns in `hidden` are stored, but not shown."""
        self.properties(name)
        shown = [column for column in df.columns if column not in (hidden or [])]
        # A folder without rows, so that the table keeps its columns when every part is empty.
        none = self.new_version_path(name)
        df.limit(0).write.parquet(none)
        folders = {-1: none.rpartition("/")[2], **self._write_parts(df, name, keys, parts)}
        self.switch(name, folders, shown, {"store.parts": str(parts)})
        return self.read(name)

    def _write_parts(self, df: DataFrame, name: str, keys: list[str], parts: int) -> dict[int, str]:
        path = self.new_version_path(name)
        # Adaptive execution divides large parts among several tasks.
        rows = df.withColumn(PART, part_of(keys, parts)).hint("rebalance", PART)
        rows.write.partitionBy(PART).parquet(path)
        written = self.spark.read.schema(f"{PART} int").parquet(path).select(PART).distinct().collect()
        return {row[PART]: f"{path.rpartition('/')[2]}/{PART}={row[PART]}" for row in written}

    def merge_parts(
        self,
        name: str,
        source: DataFrame,
        keys: list[str],
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict[str, str] | None = None,
    ) -> DataFrame:
        """Merge `source` into a divided table and rewrite only the parts that hold one of its keys.

        `merge` gets the stored rows of these parts, hidden columns included, and the source, and returns their new rows.
        """
        found, folders = self.properties(name), self.folders(name)
        parts, shown = int(found["store.parts"]), self.read(name).columns
        touched = {row[0] for row in source.select(part_of(keys, parts)).distinct().collect()}
        if touched:
            # The folder without rows comes along, so that new parts have the table's columns too.
            stored = self.spark.read.parquet(self._path(name, {p: f for p, f in folders.items() if p in touched or p < 0}))
            rows = merge(stored, source)
            folders = {p: f for p, f in folders.items() if p not in touched} | self._write_parts(rows, name, keys, parts)
        kept = {key: value for key, value in found.items() if key.startswith("note.")} | (notes or {})
        self.switch(name, folders, shown, {"store.parts": str(parts), **kept})
        return self.read(name)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise an intermediate result as Parquet under the store's
        staging folder (cutting the plan's lineage) and return it read back.
        Each call writes a new folder; drop_staged removes it."""
        path = self.new_version_path(f"_staging/{name}")
        df.write.mode("errorifexists").parquet(path)
        self._staged.append(path)
        return self.spark.read.parquet(path)

    def drop_staged(self) -> None:
        """Delete the staging folders written by this store object."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self._staged:
            path = jvm.org.apache.hadoop.fs.Path(self._staged.pop())
            path.getFileSystem(conf).delete(path, True)


def create_tables(spark: SparkSession, database: str, root: str) -> None:
    """Create the database if absent and (re)create the three typed register
    tables, empty, as Parquet tables under root. Each call uses new folders, since
    dropping a table keeps its files."""
    from plotline import schemas

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in (
        ("offices", schemas.OFFICES),
        ("territories", schemas.TERRITORIES),
        ("properties", schemas.PROPERTIES),
    ):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in schema.fields)
        location = f"{root.rstrip('/')}/{database}/{name}-{uuid.uuid4().hex[:12]}".replace("'", "\\'")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}) USING parquet LOCATION '{location}'")
