"""Cleaning and typing of raw import rows, and checks over the import history.

Raw rows hold every value as text, the way the two export layouts deliver
them. Cleaning is a narrow projection (no shuffle); the history checks group by
the property key or the import line, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotline import schemas
from plotline.functions.geo import parse_gps, sql_parse_gps
from plotline.functions.text import (
    MISSING_TOKENS,
    clean_text,
    parse_day_month_year,
    parse_whole_number,
    sql_clean_text,
    sql_day_month_year,
    sql_whole_number,
)

_TEXT_INPUTS = ["id", "subject_id", *schemas.PROPERTY_TEXT_COLUMNS, "completed_on"]


def tag_dataset(df: DataFrame, dataset: str) -> DataFrame:
    """Label rows with their dataset."""
    return df.withColumn("dataset", F.lit(dataset))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating-point NaN into null in every float and double column."""
    floats = [f.name for f in df.schema.fields if f.dataType.typeName() in ("float", "double")]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in floats})


def conform_to_schema(df: DataFrame, schema) -> DataFrame:
    """Project to the schema's columns in order, casting present columns and
    adding absent ones as typed nulls."""
    present = set(df.columns)
    return df.select(
        [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def clean_text_columns(
    raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS, whitespace: str = "all"
) -> DataFrame:
    """Strip every text value and null the missing-value tokens, keeping text.

    Columns absent from the input (a layout without them) become null. tokens
    and whitespace select the cleaning rule (see clean_text).
    """
    present = set(raw.columns)
    cols = []
    for name in schemas.CLEAN_ROW_COLUMNS:
        if name in _TEXT_INPUTS:
            value = (
                clean_text(F.col(name).cast("string"), tokens, whitespace)
                if name in present
                else F.lit(None).cast("string")
            )
            cols.append(value.alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(cols)


def _strict(parsed: Column, text: Column, what: str) -> Column:
    return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable {what}: "), text))
    )


def type_clean_rows(texts: DataFrame, errors: str = "null") -> DataFrame:
    """Type cleaned text rows: ids as longs, the completion date as a date.

    errors 'null' turns an unreadable value into null; 'raise' fails the job on
    the first one, as a strict database load would.
    """
    if errors not in ("null", "raise"):
        raise ValueError(f"unknown errors rule {errors!r}")
    typed = {
        "id": parse_whole_number("id"),
        "subject_id": parse_whole_number("subject_id"),
        "completed_on": parse_day_month_year("completed_on"),
    }
    if errors == "raise":
        typed = {c: _strict(v, F.col(c), c) for c, v in typed.items()}
    return texts.select([typed[c].alias(c) if c in typed else F.col(c) for c in schemas.CLEAN_ROW_COLUMNS])


def clean_property_rows(
    raw: DataFrame, errors: str = "null", tokens: tuple[str, ...] = MISSING_TOKENS, whitespace: str = "all"
) -> DataFrame:
    """Clean and type every import row; no row is dropped, repeats are kept."""
    return type_clean_rows(clean_text_columns(raw, tokens, whitespace), errors)


def latest_import_rows(clean: DataFrame) -> DataFrame:
    """One row per (id, dataset): the last in source order.

    Source order is batch_id, then line_no (then source_file, to break a tie
    between files). Rows without an id are left out. Aggregated with max_by so
    that each task reduces its rows before the shuffle on the key.
    """
    value_cols = [c for c in schemas.CLEAN_ROW_COLUMNS if c not in ("id", "dataset")]
    order = F.struct("batch_id", "line_no", "source_file")
    latest = (
        clean.filter(F.col("id").isNotNull())
        .groupBy("id", "dataset")
        .agg(F.max_by(F.struct(*value_cols), order).alias("row"))
    )
    return latest.select([F.col(c) if c in ("id", "dataset") else F.col(f"row.{c}").alias(c) for c in schemas.CLEAN_ROW_COLUMNS])


def property_history(clean: DataFrame) -> DataFrame:
    """One row per version of each property over all import batches.

    A property's state in a batch is its last row there. A version starts with
    the first state and with each one that differs from the state before;
    `changed` names the columns that do. Batches without the property end no version.
    """
    key, values = ["id", "dataset"], schemas.CLEAN_ROW_COLUMNS
    values = values[values.index("subject_id") : values.index("completed_on") + 1]
    # One array to compare: with a condition for each column, Spark takes minutes to plan the query.
    texts = F.array(*[F.col(c).cast("string") for c in values])
    # Reduced to a row per property and batch before the shuffle.
    states = (
        clean.filter(F.col("id").isNotNull())
        .groupBy(*key, "batch_id")
        .agg(F.max_by(F.struct(*values, texts.alias("texts")), F.struct("line_no", "source_file")).alias("state"))
    )
    by_batch = Window.partitionBy(*key).orderBy("batch_id")
    names = F.array(*map(F.lit, values))
    differs = F.filter(names, lambda _, i: ~F.get("state.texts", i).eqNullSafe(F.get("before", i)))
    versions = (
        states.withColumns(
            {"before": F.lag("state.texts").over(by_batch), "place": F.row_number().over(by_batch), "states": F.count("*").over(Window.partitionBy(*key))}
        )
        .withColumn("changed", F.when(F.col("place") > 1, differs).otherwise(F.array().cast("array<string>")))
        .filter((F.col("place") == 1) | (F.size("changed") > 0))
    )
    following = F.coalesce(F.lead("place").over(by_batch), F.col("states") + 1)
    return versions.select(
        *key,
        F.col("batch_id").alias("from_batch"),
        F.lead("batch_id").over(by_batch).alias("until_batch"),
        (following - F.col("place")).cast("bigint").alias("imports"),
        "changed",
        *[f"state.{c}" for c in values],
    )


def parse_gps_coordinates(clean: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Each row's position text parsed into two decimal(10,7) values, or nulls."""
    lat, lon = parse_gps("gps_text", ignore_case)
    return clean.select("batch_id", "source_file", "line_no", "gps_text", lat.alias("lat"), lon.alias("lon"))


def invalid_import_rows(texts: DataFrame) -> DataFrame:
    """Quarantine list: one row per (line, reason) for an unusable id, an
    unreadable completion date or position text that does not parse.

    Takes the cleaned text rows (clean_text_columns), so that the raw value
    of each failing field can be reported.
    """
    lat, _ = parse_gps("gps_text")
    checks = F.array(
        F.when(parse_whole_number("id").isNull(), F.struct(F.lit("id").alias("reason"), F.col("id").alias("raw_value"))),
        F.when(
            F.col("completed_on").isNotNull() & parse_day_month_year("completed_on").isNull(),
            F.struct(F.lit("completed_on").alias("reason"), F.col("completed_on").alias("raw_value")),
        ),
        F.when(
            F.col("gps_text").isNotNull() & lat.isNull(),
            F.struct(F.lit("gps_text").alias("reason"), F.col("gps_text").alias("raw_value")),
        ),
    )
    return (
        texts.select("batch_id", "source_file", "line_no", F.explode(F.array_compact(checks)).alias("v"))
        .select("batch_id", "source_file", "line_no", "v.reason", "v.raw_value")
        .dropDuplicates(["batch_id", "source_file", "line_no", "reason", "raw_value"])
    )


def repeated_import_lines(raw: DataFrame) -> DataFrame:
    """Import lines loaded more than once with every column equal."""
    rest = [c for c in raw.columns if c not in ("batch_id", "source_file", "line_no")]
    return (
        raw.groupBy("batch_id", "source_file", "line_no", *rest)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("batch_id", "source_file", "line_no", "copies")
    )


def out_of_order_imports(clean: DataFrame) -> DataFrame:
    """Late lines: exported before the newest export of the same property seen
    in an earlier batch. newer_export is that newest earlier-batch export.

    The window runs over one row per (property, batch), pre-aggregated before
    the shuffle, so a property imported very many times never lands whole in
    one task; the result is joined back to the lines by (property, batch).
    """
    rows = clean.filter(F.col("id").isNotNull()).select(
        "batch_id", "source_file", "line_no", "id", "dataset", "exported_at"
    )
    earlier = (
        Window.partitionBy("id", "dataset")
        .orderBy("batch_id")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    per_batch = (
        rows.groupBy("id", "dataset", "batch_id")
        .agg(F.max("exported_at").alias("_batch_newest"))
        .withColumn("newer_export", F.max("_batch_newest").over(earlier))
        .filter(F.col("newer_export").isNotNull())
        .drop("_batch_newest")
    )
    return (
        rows.join(per_batch, ["id", "dataset", "batch_id"])
        .filter(F.col("exported_at") < F.col("newer_export"))
        .select("batch_id", "source_file", "line_no", "id", "dataset", "exported_at", "newer_export")
        .dropDuplicates(["batch_id", "source_file", "line_no", "id", "dataset", "exported_at", "newer_export"])
    )


def import_batch_counts(clean: DataFrame) -> DataFrame:
    """Per (batch_id, dataset): lines, lines without id, distinct property keys
    and keys that no earlier batch held."""
    lines = clean.groupBy("batch_id", "dataset").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("id").isNull()).alias("no_id"),
    )
    first_seen = Window.partitionBy("dataset", "id")
    keys = (
        clean.filter(F.col("id").isNotNull())
        .select("dataset", "id", "batch_id")
        .distinct()
        .withColumn("first_batch", F.min("batch_id").over(first_seen))
        .groupBy("batch_id", "dataset")
        .agg(
            F.count(F.lit(1)).alias("properties"),
            F.count_if(F.col("batch_id") == F.col("first_batch")).alias("new_properties"),
        )
    )
    return lines.join(keys, ["batch_id", "dataset"], "left").select(
        "batch_id",
        "dataset",
        "lines",
        "no_id",
        F.coalesce("properties", F.lit(0)).alias("properties"),
        F.coalesce("new_properties", F.lit(0)).alias("new_properties"),
    )


# The same query as plain SQL (DuckDB dialect) over the raw tables, used to check results
# against an independent engine.

CLEAN_TEXT_ROWS_SQL = "SELECT " + ", ".join(
    f"{sql_clean_text(c)} AS {c}" if c in _TEXT_INPUTS else c for c in schemas.CLEAN_ROW_COLUMNS
) + " FROM property_rows"

CLEAN_PROPERTY_ROWS_SQL = "SELECT " + ", ".join(
    f"{sql_whole_number(c)} AS {c}"
    if c in ("id", "subject_id")
    else f"{sql_day_month_year(c)} AS {c}"
    if c == "completed_on"
    else c
    for c in schemas.CLEAN_ROW_COLUMNS
) + f" FROM ({CLEAN_TEXT_ROWS_SQL})"

LATEST_IMPORT_ROWS_SQL = f"""
SELECT {', '.join(schemas.CLEAN_ROW_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id, dataset ORDER BY batch_id DESC, line_no DESC, source_file DESC) AS rn
  FROM ({CLEAN_PROPERTY_ROWS_SQL}) WHERE id IS NOT NULL
) WHERE rn = 1"""

_LAT_SQL, _LON_SQL = sql_parse_gps("gps_text")

PARSE_GPS_COORDINATES_SQL = f"""
SELECT batch_id, source_file, line_no, gps_text, {_LAT_SQL} AS lat, {_LON_SQL} AS lon
FROM ({CLEAN_TEXT_ROWS_SQL})"""

INVALID_IMPORT_ROWS_SQL = f"""
WITH t AS ({CLEAN_TEXT_ROWS_SQL})
SELECT DISTINCT batch_id, source_file, line_no, 'id' AS reason, id AS raw_value FROM t WHERE {sql_whole_number('id')} IS NULL
UNION
SELECT DISTINCT batch_id, source_file, line_no, 'completed_on', completed_on FROM t
  WHERE completed_on IS NOT NULL AND {sql_day_month_year('completed_on')} IS NULL
UNION
SELECT DISTINCT batch_id, source_file, line_no, 'gps_text', gps_text FROM t
  WHERE gps_text IS NOT NULL AND {_LAT_SQL} IS NULL"""

REPEATED_IMPORT_LINES_SQL = (
    "SELECT batch_id, source_file, line_no, copies FROM (SELECT *, count(*) AS copies FROM property_rows "
    "GROUP BY ALL HAVING count(*) >= 2)"
)

OUT_OF_ORDER_IMPORTS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_PROPERTY_ROWS_SQL}) WHERE id IS NOT NULL),
b AS (SELECT id, dataset, batch_id, max(exported_at) AS mx FROM c GROUP BY ALL),
n AS (SELECT c.batch_id, c.source_file, c.line_no, c.id, c.dataset, c.exported_at,
        (SELECT max(mx) FROM b WHERE b.id = c.id AND b.dataset = c.dataset AND b.batch_id < c.batch_id) AS newer_export
      FROM c)
SELECT DISTINCT * FROM n WHERE exported_at < newer_export"""

IMPORT_BATCH_COUNTS_SQL = f"""
WITH c AS ({CLEAN_PROPERTY_ROWS_SQL}),
f AS (SELECT id, dataset, min(batch_id) AS first_batch FROM c WHERE id IS NOT NULL GROUP BY ALL)
SELECT batch_id, dataset, count(*) AS lines, count(*) FILTER (WHERE id IS NULL) AS no_id,
  (SELECT count(DISTINCT k.id) FROM c k WHERE k.batch_id = g.batch_id AND k.dataset = g.dataset AND k.id IS NOT NULL) AS properties,
  (SELECT count(*) FROM f WHERE f.first_batch = g.batch_id AND f.dataset = g.dataset) AS new_properties
FROM c g GROUP BY batch_id, dataset"""
