"""Runnable jobs over a folder of register tables.

Each job takes a session and the folder that holds the register's Parquet
tables (`<name>.parquet`), reads what it needs, and returns a DataFrame. Jobs
that publish tables write them under the session's shared folder (see
sources.store). Run time stamps default to RUN_TIME so that a re-run over the
same inputs reproduces the same tables; pass `now` for a real run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline import schemas
from plotline.functions.geo import parse_gps, parse_gps_double
from plotline.operators import addresses, checks, cleaning, geocoding, linking, merge, nearest, report, spatial, star, trend
from plotline.plans import increment, refresh
from plotline.sources.dictionaries import active_territories as _active, type_offices, type_territories
from plotline.sources.store import default_store

# Default run time stamp of merge and enrichment jobs.
RUN_TIME = dt.datetime.fromisoformat(schemas.DEFAULT_RUN_TIME)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One register table by name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _properties(spark, d):
    return table(spark, d, "property_store")


def _offices(spark, d):
    return type_offices(table(spark, d, "cadastral_offices"))


def _territories(spark, d):
    return type_territories(table(spark, d, "cadastral_territories"))


def _raw_rows(spark, d):
    return table(spark, d, "property_rows")


def _clean(spark, d):
    return cleaning.clean_property_rows(_raw_rows(spark, d))


def _latest(spark, d):
    return cleaning.latest_import_rows(_clean(spark, d))


def _report(spark, d):
    return report.property_report(_properties(spark, d), _territories(spark, d), _offices(spark, d))


# ------------------------------------------------------------------ report


def property_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 35-column property report, published as the view `property_report`."""
    return report.register_report(_report(spark, tables_dir), "property_report")


def published_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report, with the capital's territories, as a lasting view `plotline.published_report`;
    returns what another session reads from it."""
    store = default_store(spark)
    store.publish(_offices(spark, tables_dir), "offices")
    store.publish(_territories(spark, tables_dir), "territories")
    view = f"{store.database}.published_report"
    properties = f"parquet.`{tables_dir.rstrip('/')}/property_store.parquet`"
    report.publish_report(spark, view, properties, f"{store.database}.territories", f"{store.database}.offices")
    return spark.newSession().table(view)


def report_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact and dimension tables of the interactive report, published for other programs; returns the facts."""
    inputs = _properties(spark, tables_dir), _territories(spark, tables_dir), _offices(spark, tables_dir)
    return star.publish_star_schema(default_store(spark), *inputs)


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: report rows and how many lack coordinates, a street or a territory match."""
    return report.quality_summary(_report(spark, tables_dir))


def quality_summary_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality flags per region, district and dataset, to show where data needs fixing."""
    return report.quality_summary_by_district(_report(spark, tables_dir))


def area_report(spark: SparkSession, tables_dir: str, regions=None, districts=None, boroughs=None) -> DataFrame:
    """The property report sliced to the given regions, districts and boroughs (all when none given)."""
    return report.area_report(_report(spark, tables_dir), regions, districts, boroughs)


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map layer: located properties with their neighbour count and street and territory flags."""
    return report.map_points(_properties(spark, tables_dir), _territories(spark, tables_dir))


def properties_per_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per responsible office: properties served, per dataset, and those without coordinates."""
    return report.properties_per_office(_report(spark, tables_dir))


def office_workload_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per office, region and dataset: properties served and those lacking coordinates or a street."""
    return report.office_workload_by_region(_report(spark, tables_dir))


def office_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each office's postal address, 'street number, postcode city'."""
    return linking.office_addresses(_offices(spark, tables_dir))


def office_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offices responsible for each property by territory name alone, with contact details."""
    return report.office_directory(_properties(spark, tables_dir), _territories(spark, tables_dir), _offices(spark, tables_dir))


def count_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored properties per dataset."""
    return report.count_by_dataset(_properties(spark, tables_dir))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the office, territory and properties tables."""
    return report.table_counts(
        spark,
        {
            "offices": table(spark, tables_dir, "cadastral_offices"),
            "territories": table(spark, tables_dir, "cadastral_territories"),
            "properties": _properties(spark, tables_dir),
        },
    )


def service_ratio_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district: amenity and apartment buildings and their ratio."""
    return report.service_ratio_by_district(_properties(spark, tables_dir))


def amenity_diversity_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district: distinct building uses among amenity buildings."""
    return report.amenity_diversity_by_district(_properties(spark, tables_dir))


def _latest_with_flags(spark, d, exact: bool = False):
    territories = _territories(spark, d)
    lat, _ = parse_gps("gps_text")
    keyed = linking.with_territory_key(_latest(spark, d).withColumn("located", lat.isNotNull()), territories, exact=exact)
    return linking.flag_known_key(keyed, territories, exact=exact)


def coverage_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the current imports could be located and linked to a territory."""
    return report.coverage_stats(_latest_with_flags(spark, tables_dir))


def quality_summary_notebook_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The in-memory quality check over the current imports, with exact name matching."""
    return report.quality_summary_notebook_profile(_latest_with_flags(spark, tables_dir, exact=True))


# ------------------------------------------------------------------ dictionaries


def active_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory dictionary rows that are still valid."""
    return _active(_territories(spark, tables_dir))


def distinct_territory_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct territory names with their row and active-row counts."""
    return linking.distinct_territory_names(table(spark, tables_dir, "cadastral_territories"))


def ambiguous_territory_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active (name, district) pairs held by several active rows; they repeat report rows."""
    return linking.ambiguous_territory_names(_territories(spark, tables_dir))


def orphan_territory_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territories whose office code names no office."""
    return linking.orphan_territory_offices(
        table(spark, tables_dir, "cadastral_territories"), table(spark, tables_dir, "cadastral_offices")
    )


def unmatched_territory_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory keys of current imports that no dictionary name matches, with property counts."""
    territories = _territories(spark, tables_dir)
    keyed = linking.with_territory_key(_latest(spark, tables_dir), territories)
    return linking.unmatched_territory_keys(keyed, territories)


def strip_territory_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw territory name with its last hyphen suffix cut off."""
    return linking.strip_territory_suffix(cleaning.clean_text_columns(_raw_rows(spark, tables_dir)))


def resolve_territory_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw territory name with its territory join key."""
    return linking.resolve_territory_key(
        cleaning.clean_text_columns(_raw_rows(spark, tables_dir)), _territories(spark, tables_dir)
    )


# ------------------------------------------------------------------ checks


def property_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored property keys that are null or held by several rows."""
    return checks.check_primary_key(_properties(spark, tables_dir), ["id", "dataset"])


def dictionary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated codes in the two dictionaries."""
    return checks.dictionary_key_violations(
        table(spark, tables_dir, "cadastral_offices"), table(spark, tables_dir, "cadastral_territories")
    )


def property_column_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored properties breaking a required, label, length or range rule."""
    return checks.property_column_violations(_properties(spark, tables_dir))


def dictionary_column_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary rows breaking a required or length rule."""
    return checks.dictionary_column_violations(_offices(spark, tables_dir), _territories(spark, tables_dir))


# ------------------------------------------------------------------ imports


def clean_property_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every import row cleaned and typed; nothing dropped."""
    return _clean(spark, tables_dir)


def latest_import_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last import row in source order per property key."""
    return _latest(spark, tables_dir)


def property_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each property over all import batches, with what changed."""
    return cleaning.property_history(_clean(spark, tables_dir))


def parse_gps_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each import row's position text parsed into two fixed-point coordinates."""
    return cleaning.parse_gps_coordinates(cleaning.clean_text_columns(_raw_rows(spark, tables_dir)))


def invalid_import_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list: import lines with an unusable id, date or position text."""
    return cleaning.invalid_import_rows(cleaning.clean_text_columns(_raw_rows(spark, tables_dir)))


def repeated_import_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import lines loaded more than once, with their number of copies."""
    return cleaning.repeated_import_lines(_raw_rows(spark, tables_dir))


def out_of_order_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import lines exported before a version of the property imported in an earlier batch."""
    return cleaning.out_of_order_imports(_clean(spark, tables_dir))


def import_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per import batch and dataset: lines, lines without id, properties and new properties."""
    return cleaning.import_batch_counts(_clean(spark, tables_dir))


def quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each import run: properties with problems, and those that the run repaired or broke."""
    return trend.quality_trend(_clean(spark, tables_dir), _territories(spark, tables_dir))


# ------------------------------------------------------------------ merges


def _source(spark, d):
    return merge.import_source(_latest(spark, d))


def upsert_preserve(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """Preserving merge of the latest imports, published as table `properties`."""
    merged = merge.upsert_preserve(_properties(spark, tables_dir), _source(spark, tables_dir), now)
    return default_store(spark).publish(merged, "properties_merged")


def upsert_replace(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """Replacing merge of the latest imports, published as table `properties`."""
    merged = merge.upsert_replace(_properties(spark, tables_dir), _latest(spark, tables_dir), now)
    return default_store(spark).publish(merged, "properties_replaced")


def merge_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: keys the preserving merge inserts, updates, leaves unchanged and does not touch."""
    return merge.merge_change_counts(_properties(spark, tables_dir), _source(spark, tables_dir))


def fill_missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored properties with missing coordinates filled from their position text."""
    return merge.fill_missing_coordinates(_properties(spark, tables_dir))


def refresh_properties(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """The whole refresh in the default profile; returns the new properties table."""
    return refresh.refresh_properties(
        default_store(spark),
        _raw_rows(spark, tables_dir),
        _properties(spark, tables_dir),
        table(spark, tables_dir, "cadastral_offices"),
        table(spark, tables_dir, "cadastral_territories"),
        now,
    )


def refresh_properties_sql_profile(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """The whole refresh in the script profile; returns the new properties table."""
    return refresh.refresh_properties_sql_profile(
        default_store(spark),
        _raw_rows(spark, tables_dir),
        _properties(spark, tables_dir),
        table(spark, tables_dir, "cadastral_offices"),
        table(spark, tables_dir, "cadastral_territories"),
        now,
    )


def full_update(
    spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME, keep_on_miss: bool = True, max_km: float = 0.2
) -> DataFrame:
    """The whole periodic run: refresh, look up what is missing, recount and publish."""
    return refresh.full_update(
        default_store(spark),
        _raw_rows(spark, tables_dir),
        _properties(spark, tables_dir),
        table(spark, tables_dir, "cadastral_offices"),
        table(spark, tables_dir, "cadastral_territories"),
        table(spark, tables_dir, "address_points"),
        now,
        keep_on_miss,
        max_km,
    )


def incremental_update(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """Apply the newest import batch to the refreshed properties; returns every property that it changes."""
    store, rows, territories = default_store(spark), _raw_rows(spark, tables_dir), _territories(spark, tables_dir)
    newest = rows.agg(F.max("batch_id")).first()[0]
    earlier = refresh.refreshed(store, rows.where(F.col("batch_id") < newest), _properties(spark, tables_dir), territories, now)
    store.publish_parts(earlier, "properties_by_key", schemas.PROPERTY_KEY)
    return increment.apply_batch(store, "properties_by_key", rows.where(F.col("batch_id") == newest), territories, now)


# ------------------------------------------------------------------ spatial


def located_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored properties with both coordinates."""
    return spatial.located_points(_properties(spark, tables_dir)).select("id", "dataset", "lat", "lon")


def count_within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenities within 7 km of each located apartment, for every stored property."""
    return spatial.count_within_radius(_properties(spark, tables_dir))


def count_within_radius_fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour counts filled only where the stored count is missing."""
    props = _properties(spark, tables_dir)
    return spatial.fill_count_where_missing(props, spatial.count_within_radius(props)).select(
        "id", "dataset", "amenity_count"
    )


def radius_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs within 7 km, and apartments that have none."""
    store = default_store(spark)
    return spatial.radius_pairs(_properties(spark, tables_dir), stage=lambda df: store.stage(df, "without_pairs"))


def nearest_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each located apartment, the nearest amenity of every kind and its distance."""
    return nearest.nearest_amenities(_properties(spark, tables_dir))


def amenity_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many located apartments have each neighbour count."""
    return spatial.amenity_count_histogram(spatial.count_within_radius(_properties(spark, tables_dir)))


def smallest_amenity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten smallest neighbour counts with their frequencies."""
    return spatial.smallest_n(amenity_count_histogram(spark, tables_dir), "amenity_count", 10)


def stale_amenity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored neighbour counts that differ from a fresh computation."""
    props = _properties(spark, tables_dir)
    return spatial.stale_amenity_counts(props, spatial.count_within_radius(props))


def stale_count_impact(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """Per district, how many neighbour counts a refresh changes and by how much; publishes nothing."""
    props = _properties(spark, tables_dir)
    merged = merge.upsert_preserve(props.select(schemas.PROPERTY_COLUMNS), _source(spark, tables_dir), now)
    merged = default_store(spark).stage(merged, "merged")
    counts = spatial.count_within_radius(merged)
    refreshed = merged.drop("amenity_count").join(counts, ["id", "dataset"])
    return spatial.stale_count_impact(spatial.count_within_radius(props), refreshed)


def count_within_radius_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour counts over the current imports at full coordinate precision."""
    latest = _latest(spark, tables_dir)
    lat, lon = parse_gps_double("gps_text")
    points = latest.select("id", "dataset", lat.alias("lat"), lon.alias("lon"))
    return spatial.count_within_radius_points(default_store(spark).stage(points, "import_points"))


# ------------------------------------------------------------------ geocoding


def forward_worklist(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Stored properties to locate by address, with the lookup text."""
    return geocoding.forward_worklist(_properties(spark, tables_dir), limit)


def reverse_worklist(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Stored properties to address by position."""
    return geocoding.reverse_worklist(_properties(spark, tables_dir), limit)


def parse_geocode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen candidate of each stored geocoder answer."""
    return geocoding.parse_geocode_responses(table(spark, tables_dir, "geocode_responses"))


def explode_geocode_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate of every readable geocoder answer, in the service's order."""
    return geocoding.explode_geocode_candidates(table(spark, tables_dir, "geocode_responses"))


def geocode_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup method: answers, properties, hits, empty answers and failures."""
    return geocoding.geocode_attempt_summary(table(spark, tables_dir, "geocode_responses"))


def geocode_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far stored forward answers lie from positions the source itself gives."""
    return geocoding.geocode_accuracy(_properties(spark, tables_dir), table(spark, tables_dir, "geocode_responses"))


def geocode_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows still waiting for a lookup, with the history of their stored answers."""
    return geocoding.geocode_backlog(_properties(spark, tables_dir), table(spark, tables_dir, "geocode_responses"))


def forward_geocode_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best gazetteer point for each forward-worklist address."""
    return geocoding.forward_geocode_gazetteer(
        geocoding.forward_worklist(_properties(spark, tables_dir)), table(spark, tables_dir, "address_points")
    )


def reverse_geocode_gazetteer(spark: SparkSession, tables_dir: str, max_km: float = 0.2) -> DataFrame:
    """The best gazetteer point near each reverse-worklist position."""
    return geocoding.reverse_geocode_gazetteer(
        geocoding.reverse_worklist(_properties(spark, tables_dir)), table(spark, tables_dir, "address_points"), max_km
    ).drop("found")


def apply_forward_results(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """Stored properties with forward gazetteer results written in."""
    props = _properties(spark, tables_dir)
    results = geocoding.forward_results_from_gazetteer(props, table(spark, tables_dir, "address_points"))
    return geocoding.apply_forward(props, results, now)


def apply_reverse_results(
    spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME, keep_on_miss: bool = True, max_km: float = 0.2
) -> DataFrame:
    """Stored properties with reverse gazetteer results written in."""
    props = _properties(spark, tables_dir)
    results = geocoding.reverse_geocode_gazetteer(
        geocoding.reverse_worklist(props), table(spark, tables_dir, "address_points"), max_km
    )
    return geocoding.apply_reverse(props, results, now, keep_on_miss)


def enrich_from_gazetteer(
    spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME, keep_on_miss: bool = True, max_km: float = 0.2
) -> DataFrame:
    """Forward then reverse pass from the gazetteer, published as `properties_enriched`."""
    store = default_store(spark)
    enriched = geocoding.enrich_from_gazetteer(
        _properties(spark, tables_dir),
        table(spark, tables_dir, "address_points"),
        now,
        keep_on_miss,
        max_km,
        checkpoint=lambda df: store.stage(df, "forward"),
    )
    published = store.publish(enriched, "properties_enriched")
    store.drop_staged()
    return published


def enrich_from_responses(
    spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME, keep_on_miss: bool = True
) -> DataFrame:
    """Forward then reverse pass from stored answers, published as `properties_enriched`."""
    store = default_store(spark)
    enriched = geocoding.enrich_from_responses(
        _properties(spark, tables_dir),
        table(spark, tables_dir, "geocode_responses"),
        now,
        keep_on_miss,
        checkpoint=lambda df: store.stage(df, "forward"),
    )
    published = store.publish(enriched, "properties_enriched")
    store.drop_staged()
    return published




# ------------------------------------------------------------------ addresses


def validate_addresses(spark: SparkSession, tables_dir: str, max_km: float = 0.1) -> DataFrame:
    """Each located property's stated address against its position; the address found there is stored with the property."""
    store, properties = default_store(spark), _properties(spark, tables_dir)
    found = store.stage(addresses.validate_addresses(properties, table(spark, tables_dir, "address_points"), max_km), "addresses")
    stored = merge.update_from(properties, found, schemas.PROPERTY_KEY, ["geocode_address"])
    store.publish(stored, "properties_validated")
    return found


def duplicate_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The building that each stored property belongs to, and how many rows it has."""
    store = default_store(spark)
    return addresses.duplicate_buildings(_properties(spark, tables_dir), lambda df: store.stage(df, "buildings"))
