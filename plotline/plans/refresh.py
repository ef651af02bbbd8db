"""End-to-end refresh of the property register, in two profiles.

The default (notebook) profile keeps geocoding results on re-import and
recomputes every neighbour count. The script profile replaces re-imported rows
whole and only fills coordinates and counts that are missing.

Each refresh replaces both dictionary tables, merges the imports into the
stored properties, derives the territory key, coordinates and neighbour
counts, writes the properties table to a new version and repoints it,
publishes the report as a view and writes the quality summary. The merged
table is staged as Parquet in the shared folder (cutting the lineage) before
the neighbour count reads it on both sides of the radius join, and the staging
folder is removed once the new table is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline import schemas
from plotline.functions.geo import sql_parse_gps
from plotline.operators.cleaning import clean_property_rows, clean_text_columns, invalid_import_rows, latest_import_rows
from plotline.operators.geocoding import enrich_from_gazetteer
from plotline.operators.linking import DICTIONARY_NAME_KEYS_SQL, sql_territory_key, with_territory_key
from plotline.operators.merge import (
    UPSERT_PRESERVE_SQL,
    UPSERT_REPLACE_SQL,
    fill_missing_coordinates,
    import_source,
    upsert_preserve,
    upsert_replace,
)
from plotline.operators.report import property_report, publish_report, quality_summary, register_report
from plotline.operators.spatial import count_within_radius, sql_neighbour_counts
from plotline.sources.dictionaries import type_offices, type_territories
from plotline.sources.store import TableStore


def _finish(
    store: TableStore,
    properties: DataFrame,
    offices: DataFrame,
    territories: DataFrame,
    view_name: str,
) -> DataFrame:
    published = store.publish(properties.select(schemas.REFRESHED_COLUMNS), "properties")
    store.drop_staged()
    report = register_report(property_report(published, territories, offices), view_name)
    tables = [f"`{store.database}`.`{name}`" for name in (view_name, "properties", "territories", "offices")]
    publish_report(store.spark, *tables, district_rule="strict")
    store.publish(quality_summary(report), "quality_summary")
    return published


def _load_dictionaries(store: TableStore, raw_offices: DataFrame, raw_territories: DataFrame):
    offices = store.publish(type_offices(raw_offices), "offices")
    territories = store.publish(type_territories(raw_territories), "territories")
    return offices, territories


def refresh_properties(
    store: TableStore,
    raw_rows: DataFrame,
    stored: DataFrame,
    raw_offices: DataFrame,
    raw_territories: DataFrame,
    now: dt.datetime,
    view_name: str = "property_report",
) -> DataFrame:
    """The refresh in the default profile; returns the new properties table."""
    offices, territories = _load_dictionaries(store, raw_offices, raw_territories)
    return _finish(store, refreshed(store, raw_rows, stored, territories, now), offices, territories, view_name)


def refreshed(store: TableStore, raw_rows: DataFrame, stored: DataFrame, territories: DataFrame, now: dt.datetime) -> DataFrame:
    """The stored properties with the imports merged, their territory keys and fresh neighbour counts."""
    merged = _merge_imports(store, raw_rows, stored, now)
    return with_territory_key(_recount(merged, now), territories).select(schemas.REFRESHED_COLUMNS)


def _merge_imports(store: TableStore, raw_rows: DataFrame, stored: DataFrame, now: dt.datetime) -> DataFrame:
    """Quarantine rows without a valid id and merge the others into the stored table."""
    quarantine = invalid_import_rows(clean_text_columns(raw_rows)).filter(F.col("reason") == "id")
    store.publish(quarantine, "quarantine")
    latest = latest_import_rows(clean_property_rows(raw_rows))
    return store.stage(upsert_preserve(stored.select(schemas.PROPERTY_COLUMNS), import_source(latest), now), "merged")


def _recount(properties: DataFrame, now: dt.datetime) -> DataFrame:
    """Fresh neighbour counts; rows whose count changes are stamped."""
    counts = count_within_radius(properties).select(
        F.col("id").alias("_c_id"), F.col("dataset").alias("_c_ds"), F.col("amenity_count").alias("_fresh")
    )
    changed = ~F.col("_fresh").eqNullSafe(F.col("amenity_count"))
    return (
        properties.join(counts, (F.col("id") == F.col("_c_id")) & (F.col("dataset") == F.col("_c_ds")), "left")
        .withColumn("updated_at", F.when(changed, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("updated_at")))
        .withColumn("amenity_count", F.col("_fresh"))
        .drop("_c_id", "_c_ds", "_fresh")
    )


def full_update(
    store: TableStore,
    raw_rows: DataFrame,
    stored: DataFrame,
    raw_offices: DataFrame,
    raw_territories: DataFrame,
    address_points: DataFrame,
    now: dt.datetime,
    keep_on_miss: bool = True,
    max_km: float = 0.2,
    view_name: str = "property_report",
) -> DataFrame:
    """Refresh, then look up missing coordinates and addresses, and only then count
    neighbours, so that newly located buildings count; returns the new properties table."""
    offices, territories = _load_dictionaries(store, raw_offices, raw_territories)
    merged = _merge_imports(store, raw_rows, stored, now)
    enriched = enrich_from_gazetteer(
        merged, address_points, now, keep_on_miss, max_km, checkpoint=lambda df: store.stage(df, "forward")
    )
    counted = _recount(store.stage(enriched, "enriched"), now)
    return _finish(store, with_territory_key(counted, territories), offices, territories, view_name)


def refresh_properties_sql_profile(
    store: TableStore,
    raw_rows: DataFrame,
    stored: DataFrame,
    raw_offices: DataFrame,
    raw_territories: DataFrame,
    now: dt.datetime,
    view_name: str = "property_report",
) -> DataFrame:
    """The refresh in the script profile; returns the new properties table."""
    offices, territories = _load_dictionaries(store, raw_offices, raw_territories)
    latest = latest_import_rows(clean_property_rows(raw_rows))
    replaced = upsert_replace(stored.select(schemas.PROPERTY_COLUMNS), latest, now)
    filled = store.stage(fill_missing_coordinates(replaced, ignore_case=True), "merged")

    counts = count_within_radius(filled).select(
        F.col("id").alias("_c_id"), F.col("dataset").alias("_c_ds"), F.col("amenity_count").alias("_fresh")
    )
    counted = (
        filled.join(counts, (F.col("id") == F.col("_c_id")) & (F.col("dataset") == F.col("_c_ds")), "left")
        .withColumn("amenity_count", F.coalesce("amenity_count", "_fresh"))
        .drop("_c_id", "_c_ds", "_fresh")
    )
    keyed = with_territory_key(counted, territories)
    return _finish(store, keyed, offices, territories, view_name)


# The same refresh as plain SQL (DuckDB dialect), at the default run time, used
# to check results against an independent engine.

_NOW_SQL = f"TIMESTAMP '{schemas.DEFAULT_RUN_TIME}'"


def _sql_refreshed(merged: str, fill_only: bool) -> str:
    counts = sql_neighbour_counts("SELECT id, dataset, lat, lon FROM merged", box=True)
    cols = []
    for c in schemas.REFRESHED_COLUMNS:
        if c == "territory_key":
            cols.append(f"{sql_territory_key('m.territory_raw')} AS territory_key")
        elif c == "amenity_count":
            cols.append("coalesce(m.amenity_count, c.amenity_count) AS amenity_count" if fill_only else "c.amenity_count")
        elif c == "updated_at" and not fill_only:
            cols.append(
                f"CASE WHEN c.amenity_count IS DISTINCT FROM m.amenity_count THEN {_NOW_SQL} ELSE m.updated_at END AS updated_at"
            )
        else:
            cols.append(f"m.{c}")
    return f"""
WITH names AS ({DICTIONARY_NAME_KEYS_SQL}), merged AS ({merged})
SELECT {', '.join(cols)} FROM merged m LEFT JOIN ({counts}) c ON c.id = m.id AND c.dataset = m.dataset"""


REFRESH_PROPERTIES_SQL = _sql_refreshed(UPSERT_PRESERVE_SQL, fill_only=False)

_LAT_ANY_CASE, _LON_ANY_CASE = sql_parse_gps("gps_text", ignore_case=True)
_REPLACED_FILLED_SQL = (
    f"SELECT * REPLACE (CASE WHEN lat IS NULL THEN {_LAT_ANY_CASE} ELSE lat END AS lat, "
    f"CASE WHEN lat IS NULL THEN {_LON_ANY_CASE} ELSE lon END AS lon) FROM ({UPSERT_REPLACE_SQL})"
)
REFRESH_PROPERTIES_SQL_PROFILE_SQL = _sql_refreshed(_REPLACED_FILLED_SQL, fill_only=True)
