"""The property report and the summaries built on it.

The report links every stored property to its active territory and that
territory's office through two broadcast joins of the fixed-size dictionaries,
so building it never shuffles the property data. Summaries group by a handful
of low-cardinality columns with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.functions.geo import sql_parse_gps
from plotline.functions.text import EDGE_SPACE_CHARS, sql_czech_key, sql_strip_last_suffix
from plotline.operators.cleaning import LATEST_IMPORT_ROWS_SQL
from plotline.operators.linking import (
    DICTIONARY_NAME_KEYS_SQL,
    SQL_OFFICE_ADDRESS,
    join_office,
    join_territory,
    sql_territory_key,
    territory_match_flag,
    with_territory_key,
)
from plotline.sources.dictionaries import TYPED_OFFICES_SQL, TYPED_TERRITORIES_SQL

REPORT_COLUMNS = [
    "id",
    "dataset",
    "subject_id",
    "building_use",
    "region",
    "district",
    "borough",
    "territory_raw",
    "territory_key",
    "street",
    "city",
    "postcode",
    "gps_text",
    "lat",
    "lon",
    "has_units",
    "ownership",
    "building_type",
    "protection",
    "completed_on",
    "geocode_match",
    "geocode_address",
    "amenity_count",
    "created_at",
    "updated_at",
    "territory_code",
    "territory_name",
    "office_code",
    "office_name",
    "office_phone",
    "office_email",
    "office_address",
    "no_gps",
    "no_street",
    "no_territory",
]


def quality_flags(df: DataFrame, matched_col: str = "_matched") -> DataFrame:
    """Three 0/1 flags: no latitude, no street, no territory match."""
    return df.withColumns(
        {
            "no_gps": F.col("lat").isNull().cast("int"),
            "no_street": F.col("street").isNull().cast("int"),
            "no_territory": (~F.col(matched_col)).cast("int"),
        }
    )


def property_report(
    properties: DataFrame,
    territories: DataFrame,
    offices: DataFrame,
    district_rule: str = "strict",
) -> DataFrame:
    """The 35-column report: each property with its active territory (one row
    per match), the territory's office, the office address and three flags.

    properties are stored properties; territories and offices are typed
    dictionaries. The territory key is derived from territory_raw.
    """
    base = properties.drop("territory_code", "territory_key")
    keyed = with_territory_key(base, territories)
    linked = join_office(join_territory(keyed, territories, district_rule), offices)
    return quality_flags(linked).select(REPORT_COLUMNS)


def register_report(report: DataFrame, name: str = "property_report") -> DataFrame:
    """Publish the report as a replaceable named view for SQL users."""
    report.createOrReplaceTempView(name)
    return report


def _sql_text(value: str) -> str:
    return "'" + "".join(f"\\u{ord(c):04X}" for c in value) + "'"


def publish_report(
    spark: SparkSession, view: str, properties: str, territories: str, offices: str, district_rule: str = "if_present"
) -> None:
    """Store property_report as a view in the catalog, replacing one of that name.

    The view outlives the session and shows the tables as they are when it is
    read. properties, territories and offices name typed tables, or files as
    parquet.`path`. Of the rules in join_territory, 'strict' and 'if_present' apply.
    """

    def strip(name: str) -> str:
        head = f"trim(BOTH {_sql_text(EDGE_SPACE_CHARS)} FROM regexp_extract({name}, '(?s)^(.*)-', 1))"
        return f"CASE WHEN contains({name}, '-') THEN {head} ELSE {name} END"

    rules = {"strict": "", "if_present": "t.district_name IS NULL OR "}
    stored = [c for c in REPORT_COLUMNS[: REPORT_COLUMNS.index("territory_code")] if c != "territory_key"]
    known_name = sql_czech_key(f"trim(BOTH {_sql_text(EDGE_SPACE_CHARS)} FROM territory_name)")
    columns = {c: f"k.{c}" for c in (*stored, "territory_key")} | {
        "territory_code": "t.territory_code",
        "territory_name": "t.territory_name",
        "office_code": "o.office_code",
        "office_name": "o.name",
        "office_phone": "o.phone",
        "office_email": "o.email",
        "office_address": """concat_ws(', ', nullif(concat_ws(' ', o.street, o.house_number), ''),
            nullif(concat_ws(' ', o.postcode, o.city), ''))""",
        "no_gps": "int(k.lat IS NULL)",
        "no_street": "int(k.street IS NULL)",
        "no_territory": "int(t.territory_code IS NULL)",
    }
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        WITH known AS (SELECT DISTINCT {known_name} AS name FROM {territories}),
        stripped AS (SELECT {", ".join(stored)}, {strip("territory_raw")} AS once FROM {properties}),
        keyed AS (
            SELECT s.*, CASE WHEN known.name IS NULL AND contains(once, '-') THEN {strip("once")} ELSE once END AS territory_key
            FROM stripped s LEFT JOIN known ON {sql_czech_key("once")} = known.name)
        SELECT {", ".join(f"{columns[c]} AS {c}" for c in REPORT_COLUMNS)}
        FROM keyed k
        LEFT JOIN (SELECT * FROM {territories} WHERE valid_to IS NULL) t
            ON {sql_czech_key("k.territory_key")} = {sql_czech_key("t.territory_name")}
            AND ({rules[district_rule]}{sql_czech_key("k.district")} = {sql_czech_key("t.district_name")})
        LEFT JOIN {offices} o ON o.office_code = t.office_code""")


def _flag_sums() -> list:
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("no_gps").cast("bigint").alias("no_gps"),
        F.sum("no_street").cast("bigint").alias("no_street"),
        F.sum("no_territory").cast("bigint").alias("no_territory"),
    ]


def quality_summary(report: DataFrame) -> DataFrame:
    """Per dataset: report rows and the sum of each quality flag."""
    return report.groupBy("dataset").agg(*_flag_sums())


def quality_summary_by_district(report: DataFrame) -> DataFrame:
    """Quality flags per (region, district, dataset); nulls form their own group."""
    return report.groupBy("region", "district", "dataset").agg(*_flag_sums())


def area_report(
    report: DataFrame,
    regions: Sequence[str] | None = None,
    districts: Sequence[str] | None = None,
    boroughs: Sequence[str] | None = None,
) -> DataFrame:
    """Report rows inside the given regions, districts and boroughs.

    Each list filters only when given; comparison is exact and a null value
    never passes a given list. The filters push down to the property scan.
    """
    cond = F.lit(True)
    for column, values in (("region", regions), ("district", districts), ("borough", boroughs)):
        if values is not None:
            cond = cond & F.col(column).isin(list(values))
    return report.filter(cond)


def map_points(properties: DataFrame, territories: DataFrame) -> DataFrame:
    """Map layer: each located property with its stored neighbour count as the
    bubble size, and its street and territory flags. The territory flag uses a
    distinct set of active (name, district) keys, so no shuffle is needed."""
    located = properties.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    keyed = with_territory_key(located.drop("territory_key"), territories)
    return territory_match_flag(keyed, territories).select(
        "id",
        "dataset",
        "lat",
        "lon",
        "amenity_count",
        F.col("street").isNull().cast("int").alias("no_street"),
        (~F.col("_matched")).cast("int").alias("no_territory"),
    )


def properties_per_office(report: DataFrame) -> DataFrame:
    """Per responsible office: distinct properties served, per dataset, and
    those without coordinates. Null office_code groups unlinked rows."""
    per_key = report.groupBy("office_code", "id", "dataset").agg(
        F.first("office_name", ignorenulls=True).alias("office_name"),
        F.max("no_gps").alias("no_gps"),
    )
    return per_key.groupBy("office_code").agg(
        F.first("office_name", ignorenulls=True).alias("office_name"),
        F.count(F.lit(1)).alias("properties"),
        F.count_if(F.col("dataset") == "amenity").alias("amenities"),
        F.count_if(F.col("dataset") == "apartment").alias("apartments"),
        F.count_if(F.col("no_gps") == 1).alias("no_gps"),
    )


def office_workload_by_region(report: DataFrame) -> DataFrame:
    """Per responsible office, region and dataset: distinct properties served
    and those without coordinates or street, to plan office capacity. Null
    office_code groups properties with no office."""
    per_key = report.groupBy("office_code", "region", "dataset", "id").agg(
        F.first("office_name", ignorenulls=True).alias("office_name"),
        F.max("no_gps").alias("no_gps"),
        F.max("no_street").alias("no_street"),
    )
    return per_key.groupBy("office_code", "region", "dataset").agg(
        F.first("office_name", ignorenulls=True).alias("office_name"),
        F.count(F.lit(1)).alias("properties"),
        F.count_if(F.col("no_gps") == 1).alias("no_gps"),
        F.count_if(F.col("no_street") == 1).alias("no_street"),
    )


def office_directory(properties: DataFrame, territories: DataFrame, offices: DataFrame) -> DataFrame:
    """Offices responsible for each property by territory name alone (district
    ignored, active rows only), with contact details; one row per distinct
    (property, office). Unlinked properties appear once with office_address ''."""
    keyed = with_territory_key(properties.drop("territory_code", "territory_key"), territories)
    linked = join_office(join_territory(keyed, territories, district_rule="ignore"), offices)
    return linked.select(
        "id",
        "dataset",
        "street",
        "city",
        "postcode",
        "territory_key",
        "office_code",
        "office_name",
        "office_phone",
        "office_email",
        "office_address",
    ).dropDuplicates(["id", "dataset", "office_code"])


def count_by_dataset(properties: DataFrame) -> DataFrame:
    """Stored properties per dataset."""
    return properties.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = counts[0]
    for other in counts[1:]:
        out = out.unionByName(other)
    return out


def service_ratio_by_district(properties: DataFrame) -> DataFrame:
    """Per district: amenity and apartment rows and their ratio, null where
    either count is zero."""
    counts = properties.groupBy("district").agg(
        F.count_if(F.col("dataset") == "amenity").alias("amenities"),
        F.count_if(F.col("dataset") == "apartment").alias("apartments"),
    )
    ratio = F.when(
        (F.col("amenities") > 0) & (F.col("apartments") > 0),
        F.col("amenities").cast("double") / F.col("apartments").cast("double"),
    )
    return counts.withColumn("service_ratio", ratio)


def amenity_diversity_by_district(properties: DataFrame) -> DataFrame:
    """Per district: distinct building uses among amenity rows, a missing use
    counting as one more value; null for districts without amenities."""
    is_amenity = F.col("dataset") == "amenity"
    per_use = properties.select("district", F.when(is_amenity, F.col("building_use")).alias("use"), is_amenity.alias("_a")).distinct()
    return per_use.groupBy("district").agg(
        F.when(F.max("_a"), F.count_if(F.col("_a"))).cast("bigint").alias("uses")
    )


def coverage_stats(latest: DataFrame) -> DataFrame:
    """One row: latest rows, located rows, rows with a key, keys that name a
    dictionary territory, and located apartments.

    latest carries `located` (bool), `territory_key` and `key_known` (bool).
    """
    return latest.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("located")).alias("located"),
        F.count_if(F.col("territory_key").isNotNull()).alias("with_key"),
        F.count_if(F.col("territory_key").isNotNull() & F.col("key_known")).alias("matched_key"),
        F.count_if(F.col("located") & (F.col("dataset") == "apartment")).alias("located_apartments"),
    )


def quality_summary_notebook_profile(latest: DataFrame) -> DataFrame:
    """The in-memory variant of the quality check over the latest imports:
    per dataset, rows not located, without street, without a known key.

    latest carries `located`, `street` and `key_known` (exact-text match).
    """
    return latest.groupBy("dataset").agg(
        F.count_if(~F.col("located")).alias("no_gps"),
        F.count_if(F.col("street").isNull()).alias("no_street"),
        F.count_if(~F.col("key_known")).alias("no_territory"),
    )


# The same query as plain SQL (DuckDB dialect) over the raw tables, used to check results
# against an independent engine.


def _sql_linked(district_rule: str) -> str:
    district = (
        f" AND {sql_czech_key('a.district_name')} = {sql_czech_key('k.district')}" if district_rule == "strict" else ""
    )
    return f"""
WITH names AS ({DICTIONARY_NAME_KEYS_SQL}),
terr AS ({TYPED_TERRITORIES_SQL}),
offi AS (SELECT *, {SQL_OFFICE_ADDRESS} AS addr FROM ({TYPED_OFFICES_SQL})),
k AS (SELECT * EXCLUDE (territory_code), {sql_territory_key('territory_raw')} AS territory_key FROM property_store)
SELECT k.*, a.territory_code, a.territory_name, o.office_code, o.name AS office_name, o.phone AS office_phone,
  o.email AS office_email, coalesce(o.addr, '') AS office_address,
  CAST(k.lat IS NULL AS INT) AS no_gps, CAST(k.street IS NULL AS INT) AS no_street,
  CAST(a.territory_code IS NULL AS INT) AS no_territory
FROM k LEFT JOIN (SELECT * FROM terr WHERE valid_to IS NULL) a
  ON {sql_czech_key('a.territory_name')} = {sql_czech_key('k.territory_key')}{district}
LEFT JOIN offi o ON o.office_code = a.office_code"""


PROPERTY_REPORT_SQL = f"SELECT {', '.join(REPORT_COLUMNS)} FROM ({_sql_linked('strict')})"

QUALITY_SUMMARY_SQL = f"""
SELECT dataset, count(*) AS total_rows, CAST(sum(no_gps) AS BIGINT) AS no_gps,
  CAST(sum(no_street) AS BIGINT) AS no_street, CAST(sum(no_territory) AS BIGINT) AS no_territory
FROM ({PROPERTY_REPORT_SQL}) GROUP BY dataset"""

QUALITY_SUMMARY_BY_DISTRICT_SQL = f"""
SELECT region, district, dataset, count(*) AS total_rows, CAST(sum(no_gps) AS BIGINT) AS no_gps,
  CAST(sum(no_street) AS BIGINT) AS no_street, CAST(sum(no_territory) AS BIGINT) AS no_territory
FROM ({PROPERTY_REPORT_SQL}) GROUP BY region, district, dataset"""

AREA_REPORT_SQL = PROPERTY_REPORT_SQL

MAP_POINTS_SQL = f"""
SELECT s.id, s.dataset, s.lat, s.lon, s.amenity_count, CAST(s.street IS NULL AS INT) AS no_street,
  (SELECT min(r.no_territory) FROM ({PROPERTY_REPORT_SQL}) r WHERE r.id = s.id AND r.dataset = s.dataset) AS no_territory
FROM property_store s WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL"""

PROPERTIES_PER_OFFICE_SQL = f"""
WITH r AS ({PROPERTY_REPORT_SQL})
SELECT office_code, any_value(office_name) AS office_name, count(DISTINCT (id, dataset)) AS properties,
  count(DISTINCT id) FILTER (WHERE dataset = 'amenity') AS amenities,
  count(DISTINCT id) FILTER (WHERE dataset = 'apartment') AS apartments,
  count(DISTINCT (id, dataset)) FILTER (WHERE lat IS NULL) AS no_gps
FROM r GROUP BY office_code"""

OFFICE_DIRECTORY_SQL = f"""
SELECT DISTINCT ON (id, dataset, office_code) id, dataset, street, city, postcode, territory_key,
  office_code, office_name, office_phone, office_email, office_address
FROM ({_sql_linked('ignore')})"""

COUNT_BY_DATASET_SQL = "SELECT dataset, count(*) AS rows FROM property_store GROUP BY dataset"

TABLE_COUNTS_SQL = """
SELECT 'offices' AS table_name, count(*) AS rows FROM cadastral_offices
UNION ALL SELECT 'territories', count(*) FROM cadastral_territories
UNION ALL SELECT 'properties', count(*) FROM property_store"""

SERVICE_RATIO_BY_DISTRICT_SQL = """
SELECT district, amenities, apartments,
  CASE WHEN amenities > 0 AND apartments > 0 THEN amenities / apartments END AS service_ratio
FROM (SELECT district, count(*) FILTER (WHERE dataset = 'amenity') AS amenities,
        count(*) FILTER (WHERE dataset = 'apartment') AS apartments FROM property_store GROUP BY district)"""

AMENITY_DIVERSITY_BY_DISTRICT_SQL = """
SELECT district,
  CASE WHEN count(*) FILTER (WHERE dataset = 'amenity') > 0 THEN
    count(DISTINCT building_use) FILTER (WHERE dataset = 'amenity')
    + max(CASE WHEN dataset = 'amenity' AND building_use IS NULL THEN 1 ELSE 0 END) END AS uses
FROM property_store GROUP BY district"""

_LAT_SQL, _ = sql_parse_gps("gps_text")

COVERAGE_STATS_SQL = f"""
WITH names AS ({DICTIONARY_NAME_KEYS_SQL}),
l AS (SELECT *, {_LAT_SQL} IS NOT NULL AS located, {sql_territory_key('territory_raw')} AS territory_key
      FROM ({LATEST_IMPORT_ROWS_SQL}))
SELECT count(*) AS rows, count(*) FILTER (WHERE located) AS located,
  count(territory_key) AS with_key,
  count(*) FILTER (WHERE territory_key IS NOT NULL AND {sql_czech_key('territory_key')} IN (SELECT k FROM names)) AS matched_key,
  count(*) FILTER (WHERE located AND dataset = 'apartment') AS located_apartments
FROM l"""

_FIRST_SQL = sql_strip_last_suffix("territory_raw")

QUALITY_SUMMARY_NOTEBOOK_PROFILE_SQL = f"""
WITH names AS (SELECT DISTINCT territory_name AS k FROM ({TYPED_TERRITORIES_SQL}) WHERE territory_name IS NOT NULL),
f AS (SELECT *, {_LAT_SQL} IS NOT NULL AS located, {_FIRST_SQL} AS f FROM ({LATEST_IMPORT_ROWS_SQL})),
l AS (SELECT *, (CASE WHEN NOT EXISTS (SELECT 1 FROM names WHERE names.k = f.f) AND contains(f.f, '-')
                      THEN {sql_strip_last_suffix("f.f")} ELSE f.f END) AS territory_key FROM f)
SELECT dataset, count(*) FILTER (WHERE NOT located) AS no_gps, count(*) FILTER (WHERE street IS NULL) AS no_street,
  count(*) FILTER (WHERE territory_key IS NULL OR territory_key NOT IN (SELECT k FROM names)) AS no_territory
FROM l GROUP BY dataset"""

OFFICE_WORKLOAD_BY_REGION_SQL = f"""
SELECT office_code, region, dataset, any_value(office_name) AS office_name, count(DISTINCT id) AS properties,
  count(DISTINCT id) FILTER (WHERE lat IS NULL) AS no_gps, count(DISTINCT id) FILTER (WHERE street IS NULL) AS no_street
FROM ({PROPERTY_REPORT_SQL}) GROUP BY office_code, region, dataset"""
