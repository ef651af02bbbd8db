"""Bring the stored properties up to date with one more import batch.

A full refresh recounts every apartment's neighbours. One batch changes few of them: apartments
that it adds or moves, and those within reach of an amenity that appeared, moved or vanished. Only the
former are counted anew; for the latter the stored count is corrected by the amenities that came
and went. Of the stored table, only the parts that hold a changed property are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline import schemas
from plotline.operators.cleaning import clean_text_columns, invalid_import_rows, latest_import_rows, type_clean_rows
from plotline.operators.linking import with_territory_key
from plotline.operators.merge import import_source, upsert_preserve
from plotline.operators.spatial import DEFAULT_BOX, DEFAULT_KM, count_within_radius, located_points, sums_within_radius
from plotline.plans.refresh import REFRESH_PROPERTIES_SQL
from plotline.sources.store import TableStore

KEY = schemas.PROPERTY_KEY
#: What a change is about: all columns but the key and the time stamps.
VALUES = [c for c in schemas.REFRESHED_COLUMNS if c not in (*KEY, "created_at", "updated_at")]


def _moved(before: DataFrame, after: DataFrame) -> DataFrame:
    """Where located amenities became more or fewer: lat, lon and by how many."""
    rows = [
        located_points(rows, "amenity").select("lat", "lon", F.lit(weight).alias("n")) for rows, weight in ((before, -1), (after, 1))
    ]
    return rows[0].unionByName(rows[1]).groupBy("lat", "lon").agg(F.sum("n").alias("n")).where("n <> 0")


def _corrections(apartments: DataFrame, moved: DataFrame) -> DataFrame:
    """id, dataset and `more`: by how much the counts of these apartments change."""
    found = sums_within_radius(apartments, moved, KEY, DEFAULT_KM, DEFAULT_BOX).where("n <> 0")
    return found.withColumnRenamed("n", "more")


def _same_place(a: str, b: str) -> Column:
    return F.col(f"{a}.lat").eqNullSafe(F.col(f"{b}.lat")) & F.col(f"{a}.lon").eqNullSafe(F.col(f"{b}.lon"))


def apply_batch(store: TableStore, table: str, raw_rows: DataFrame, territories: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge one batch of raw import rows into the refreshed table `table`, which is divided by its key.

    Returns one row per property that the batch changes: its new values, `change` (inserted or updated),
    `changed` (the columns that differ, empty if inserted) and `count_before`, its neighbour count until now.
    Rows without a valid id are published as `quarantine`. Applying a batch again changes nothing.
    """
    texts = clean_text_columns(raw_rows)
    store.publish(invalid_import_rows(texts).where("reason = 'id'"), "quarantine")
    source = store.stage(import_source(latest_import_rows(type_clean_rows(texts))), "batch")

    stored = store.read(table)
    named = store.stage(stored.join(source.select(KEY), KEY, "left_semi"), "named")
    merged = upsert_preserve(named.select(schemas.PROPERTY_COLUMNS), source, now)
    merged = store.stage(with_territory_key(merged, territories).select(schemas.REFRESHED_COLUMNS), "merged")

    # Apartments that are new or stand elsewhere than before are counted against all amenities.
    placed = located_points(merged, "apartment").alias("m").join(named.alias("s"), KEY, "left")
    stays = F.col("s.created_at").isNotNull() & _same_place("m", "s")
    fresh = placed.where(~stays).select(*KEY, "m.lat", "m.lon")
    others = stored.join(source.select(KEY), KEY, "left_anti")
    amenities = located_points(others.unionByName(merged), "amenity").select(*KEY, "lat", "lon")
    counts = count_within_radius(fresh.unionByName(amenities)).where("dataset = 'apartment'")
    counts = counts.select(*KEY, F.col("amenity_count").alias("count"))

    # The others keep their count, corrected by what changed around them.
    settled = placed.where(stays).select(*KEY, "m.lat", "m.lon")
    settled = settled.unionByName(located_points(others, "apartment").select(*KEY, "lat", "lon"))
    more = store.stage(_corrections(settled, store.stage(_moved(named, merged), "moved")), "corrections")
    kept = placed.where(stays).select(*KEY, F.col("s.amenity_count").alias("kept")).join(more, KEY, "left")
    counts = counts.unionByName(kept.select(*KEY, (F.col("kept") + F.coalesce("more", F.lit(0))).alias("count")))
    counted = merged.join(counts, KEY, "left").withColumn("amenity_count", F.col("count")).drop("count")
    nearby = others.join(more, KEY).withColumn("amenity_count", F.col("amenity_count") + F.col("more")).drop("more")

    new = counted.unionByName(nearby).select(*schemas.REFRESHED_COLUMNS).alias("n")
    before = named.unionByName(others.join(more.select(KEY), KEY, "left_semi")).alias("b")
    known = F.col("b.created_at").isNotNull()
    # One array to compare: a condition for each column would take long to plan.
    texts_of = [F.array(*(F.col(f"{side}.{c}").cast("string") for c in VALUES)) for side in ("n", "b")]
    differs = F.filter(F.array(*map(F.lit, VALUES)), lambda _, i: ~F.get("new", i).eqNullSafe(F.get("old", i)))
    changes = new.join(before, KEY, "left").select(
        *KEY,
        F.when(known, "updated").otherwise("inserted").alias("change"),
        F.col("b.amenity_count").alias("count_before"),
        *(F.col(f"n.{c}") for c in VALUES),
        F.coalesce("b.created_at", F.lit(now).cast("timestamp_ntz")).alias("created_at"),
        texts_of[0].alias("new"),
        texts_of[1].alias("old"),
    )
    changes = changes.withColumn("changed", F.when(F.col("change") == "updated", differs).otherwise(F.array().cast("array<string>")))
    changes = store.stage(changes.where("change = 'inserted' OR size(changed) > 0").drop("new", "old"), "changes")

    rows = changes.withColumn("updated_at", F.lit(now).cast("timestamp_ntz")).select(schemas.REFRESHED_COLUMNS)
    store.merge_parts(table, rows, KEY, lambda old, changed: old.join(changed.select(KEY), KEY, "left_anti").unionByName(changed))
    return changes.select(*KEY, "change", "changed", "count_before", *VALUES)


def _rows_of(condition: str) -> str:
    """The refreshed table if only import rows that meet the condition had arrived, as SQL."""
    return REFRESH_PROPERTIES_SQL.replace("FROM property_rows", f"FROM (SELECT * FROM property_rows WHERE {condition})")


# The same query as plain SQL (DuckDB dialect): two full refreshes compared.
_CHANGED = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in VALUES)
INCREMENTAL_UPDATE_SQL = f"""
WITH b AS ({_rows_of("batch_id < (SELECT max(batch_id) FROM property_rows)")}), n AS ({_rows_of("true")}),
c AS (SELECT n.*, b.id IS NULL AS fresh, b.amenity_count AS count_before, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS names
      FROM n LEFT JOIN b ON b.id = n.id AND b.dataset = n.dataset)
SELECT id, dataset, CASE WHEN fresh THEN 'inserted' ELSE 'updated' END AS change,
       CASE WHEN fresh THEN [] ELSE names END AS changed, count_before, {", ".join(VALUES)}
FROM c WHERE fresh OR len(names) > 0"""
