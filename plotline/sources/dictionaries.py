"""Office and territory dictionaries: typing and file loaders.

The dictionaries are the national cadastral registers, a fixed-size input
(about 120 offices, 13,000 territories) whatever the size of the property data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plotline import schemas
from plotline.functions.text import (
    blank_to_null,
    parse_day_month_year,
    parse_signed_integer,
    sql_blank_to_null,
    sql_day_month_year,
)

LEGACY_CHARSETS_CONF = "spark.sql.legacy.javaCharsets"

_OFFICE_INTEGERS = {"office_code": "bigint", "parent_code": "bigint", "office_type": "tinyint"}
_TERRITORY_INTEGERS = {
    "territory_code": "bigint",
    "region_code": "bigint",
    "district_code": "bigint",
    "municipality_code": "bigint",
    "office_code": "bigint",
}
_DATES = ("valid_from", "valid_to")


def _typed(df: DataFrame, columns: list[str], integers: dict[str, str]) -> DataFrame:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out: list[Column] = []
    for name in columns:
        c = F.col(name)
        is_text = isinstance(types[name], StringType)
        if name in integers:
            value = parse_signed_integer(blank_to_null(c)) if is_text else c
            out.append(value.cast(integers[name]).alias(name))
        elif name in _DATES:
            out.append(parse_day_month_year(blank_to_null(c.cast("string"))).alias(name))
        else:
            out.append(blank_to_null(c.cast("string")).alias(name))
    return df.select(out)


def type_offices(raw: DataFrame) -> DataFrame:
    """Type the office dictionary: text stripped with blanks as null, codes as
    integers, validity dates parsed from day.month.year."""
    return _typed(raw, schemas.OFFICE_COLUMNS, _OFFICE_INTEGERS)


def type_territories(raw: DataFrame) -> DataFrame:
    """Type the territory dictionary like type_offices."""
    return _typed(raw, schemas.TERRITORY_COLUMNS, _TERRITORY_INTEGERS)


def active_territories(territories: DataFrame) -> DataFrame:
    """Territory rows still valid: those with no end date."""
    return territories.filter(F.col("valid_to").isNull())


def _string_schema(fields: list[str]) -> StructType:
    return StructType([StructField(f, StringType()) for f in fields])


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow Java charsets such as windows-1250 in the text readers.

    The setting must still hold when the read runs, so it is set for the session.
    """
    spark.conf.set(LEGACY_CHARSETS_CONF, "true")


def _read_positional(spark: SparkSession, path: str, fields: list[str], encoding: str) -> DataFrame:
    enable_legacy_charsets(spark)
    return (
        spark.read.schema(_string_schema(fields))
        .option("sep", ";")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_office_file(spark: SparkSession, path: str, encoding: str = "windows-1250") -> DataFrame:
    """Load the raw office file by position: ';'-separated, optional double
    quotes, one header line (ignored), 23 fields of which 19 are kept."""
    raw = _read_positional(spark, path, schemas.OFFICE_FILE_FIELDS, encoding)
    return type_offices(raw)


def read_territory_file(spark: SparkSession, path: str, encoding: str = "windows-1250") -> DataFrame:
    """Load the raw territory file by position: 17 fields of which 12 are kept."""
    raw = _read_positional(spark, path, schemas.TERRITORY_FILE_FIELDS, encoding)
    return type_territories(raw)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def select_rename(df: DataFrame, mapping: dict[str, str], allow_missing: bool = False) -> DataFrame:
    """Keep the mapped columns under their new names and drop the rest.

    A mapped column that is absent raises ValueError, or becomes a null text
    column when allow_missing is set.
    """
    present = set(df.columns)
    missing = [src for src in mapping if src not in present]
    if missing and not allow_missing:
        raise ValueError(f"missing mapped columns: {', '.join(missing)}")
    cols = [
        (F.col(f"`{src}`") if src in present else F.lit(None).cast("string")).alias(dst)
        for src, dst in mapping.items()
    ]
    return df.select(cols)


def read_offices_by_header(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Load the office file by its header names, in any column order.

    Header names are matched after stripping padding; unmapped columns are
    dropped and a missing mapped column fails the load. Values are read as text.
    """
    return type_offices(_read_by_header(spark, path, schemas.OFFICE_HEADER_MAP, encoding))


def read_territories_by_header(spark: SparkSession, path: str, encoding: str = "windows-1250") -> DataFrame:
    """Load the territory file by its header names, under the rules of read_offices_by_header."""
    return type_territories(_read_by_header(spark, path, schemas.TERRITORY_HEADER_MAP, encoding))


def _read_by_header(spark: SparkSession, path: str, mapping: dict[str, str], encoding: str) -> DataFrame:
    enable_legacy_charsets(spark)
    raw = (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return select_rename(normalize_headers(raw), mapping)


# The same query as plain SQL (DuckDB dialect) over the raw dictionary tables, used to check
# results against an independent engine.


def _sql_typed(table: str, columns: list[str], integers: dict[str, str]) -> str:
    sql_types = {"bigint": "BIGINT", "tinyint": "TINYINT"}
    out = []
    for c in columns:
        if c in integers:
            out.append(f"CAST({c} AS {sql_types[integers[c]]}) AS {c}")
        elif c in _DATES:
            out.append(f"{sql_day_month_year(sql_blank_to_null(c))} AS {c}")
        else:
            out.append(f"{sql_blank_to_null(c)} AS {c}")
    return f"SELECT {', '.join(out)} FROM {table}"


TYPED_OFFICES_SQL = _sql_typed("cadastral_offices", schemas.OFFICE_COLUMNS, _OFFICE_INTEGERS)
TYPED_TERRITORIES_SQL = _sql_typed("cadastral_territories", schemas.TERRITORY_COLUMNS, _TERRITORY_INTEGERS)
ACTIVE_TERRITORIES_SQL = f"SELECT * FROM ({TYPED_TERRITORIES_SQL}) WHERE valid_to IS NULL"
