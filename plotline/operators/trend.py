"""How the quality of the imported data developed from one import run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotline.functions.geo import parse_gps, sql_parse_gps
from plotline.operators.cleaning import CLEAN_PROPERTY_ROWS_SQL
from plotline.operators.linking import DICTIONARY_NAME_KEYS_SQL, sql_territory_key, territory_match_flag, with_territory_key
from plotline.functions.text import sql_czech_key
from plotline.sources.dictionaries import TYPED_TERRITORIES_SQL

PROBLEMS = ("no_gps", "no_street", "no_territory")


def quality_trend(clean: DataFrame, territories: DataFrame) -> DataFrame:
    """After each import run and per dataset: properties, those with each problem, and those repaired or broken by the run.

    A property's state is its last row so far. Only rows of a run change anything, so each run adds what it changes
    to the sums of the run before; no state is built twice. A run without rows of a dataset repeats its sums.
    """
    key, order = ["id", "dataset"], F.struct("line_no", "source_file")
    fields = ("gps_text", "street", "territory_raw", "district")
    # Reduced to a row per property and run before the shuffle.
    states = clean.where("id IS NOT NULL").groupBy(*key, "batch_id").agg(F.max_by(F.struct(*fields), order).alias("s"))
    states = with_territory_key(states.select(*key, "batch_id", "s.*"), territories)
    flagged = territory_match_flag(states, territories).select(
        *key,
        "batch_id",
        parse_gps("gps_text")[0].isNull().cast("int").alias("no_gps"),
        F.col("street").isNull().cast("int").alias("no_street"),
        (~F.col("_matched")).cast("int").alias("no_territory"),
    )
    flagged = flagged.withColumn("bad", F.greatest(*PROBLEMS))
    before = F.lag(F.struct(*PROBLEMS, "bad")).over(Window.partitionBy(*key).orderBy("batch_id"))
    changes = flagged.withColumn("was", before).groupBy("dataset", "batch_id").agg(
        F.count_if(F.col("was").isNull()).alias("properties"),
        *(F.sum(F.col(p) - F.coalesce(f"was.{p}", F.lit(0))).alias(p) for p in PROBLEMS),
        F.count_if(F.expr("was.bad = 1 AND bad = 0")).alias("repaired"),
        F.count_if(F.expr("was.bad = 0 AND bad = 1")).alias("broken"),
    )
    # One number for each import run.
    runs = sorted(row["batch_id"] for row in clean.select("batch_id").distinct().collect())
    first = changes.groupBy("dataset").agg(F.min("batch_id").alias("first"))
    every = first.select("dataset", "first", F.explode(F.array(*map(F.lit, runs)).cast("array<bigint>")).alias("batch_id")).where("batch_id >= first")
    so_far = Window.partitionBy("dataset").orderBy("batch_id")
    return every.join(changes, ["dataset", "batch_id"], "left").select(
        "batch_id",
        "dataset",
        *(F.sum(c).over(so_far).alias(c) for c in ("properties", *PROBLEMS)),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("repaired", "broken")),
    )


# The same query as plain SQL (DuckDB dialect), building the state after every run.
_LAT, _ = sql_parse_gps("gps_text")
QUALITY_TREND_SQL = f"""
WITH names AS ({DICTIONARY_NAME_KEYS_SQL}), active AS (
  SELECT DISTINCT {sql_czech_key("territory_name")} AS n, {sql_czech_key("district_name")} AS d FROM ({TYPED_TERRITORIES_SQL}) WHERE valid_to IS NULL),
runs AS (SELECT DISTINCT batch_id AS run, lag(batch_id) OVER (ORDER BY batch_id) AS previous FROM (SELECT DISTINCT batch_id FROM property_rows)),
rows AS (SELECT *, {sql_territory_key("territory_raw")} AS territory_key FROM ({CLEAN_PROPERTY_ROWS_SQL}) WHERE id IS NOT NULL),
last AS (SELECT * FROM (SELECT run, previous, rows.*, row_number() OVER (PARTITION BY run, id, dataset
         ORDER BY batch_id DESC, line_no DESC, source_file DESC) AS place FROM runs JOIN rows ON batch_id <= run) WHERE place = 1),
f AS (SELECT run, previous, id, dataset, CAST({_LAT} IS NULL AS INT) AS g, CAST(street IS NULL AS INT) AS s,
      CAST(NOT EXISTS (SELECT 1 FROM active WHERE n = {sql_czech_key("territory_key")} AND d = {sql_czech_key("district")}) AS INT) AS t FROM last)
SELECT f.run AS batch_id, f.dataset, count(*) AS properties, CAST(sum(f.g) AS BIGINT) AS no_gps, CAST(sum(f.s) AS BIGINT) AS no_street,
  CAST(sum(f.t) AS BIGINT) AS no_territory, count(*) FILTER (WHERE f.g + f.s + f.t = 0 AND b.g + b.s + b.t > 0) AS repaired,
  count(*) FILTER (WHERE f.g + f.s + f.t > 0 AND b.g + b.s + b.t = 0) AS broken
FROM f LEFT JOIN f b ON b.run = f.previous AND b.id = f.id AND b.dataset = f.dataset GROUP BY ALL"""
