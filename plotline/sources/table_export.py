"""Read a stored-table export in the regional text format.

The export is UTF-8 with a byte-order mark, ';'-separated with one header
line, decimal commas, dates as dd.MM.yyyy and time stamps as dd.MM.yyyy HH:mm.
Spark's CSV reader parses it in parallel with an explicit schema: the Czech
locale makes it read decimal commas (without it they silently become null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plotline import schemas


def read_table_export(spark: SparkSession, path: str, schema: StructType = schemas.PROPERTIES) -> DataFrame:
    """Typed rows of an exported table; the header line is skipped and columns
    are taken in the schema's order."""
    nullable = StructType([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    return (
        spark.read.schema(nullable)
        .option("sep", ";")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("locale", "cs-CZ")
        .option("dateFormat", "dd.MM.yyyy")
        .option("timestampNTZFormat", "dd.MM.yyyy HH:mm")
        .option("mode", "FAILFAST")
        .csv(path)
    )
