"""The tables behind an interactive report: properties as facts, territories and offices as their dimensions.

Following a link from a fact neither repeats nor loses it, since each names at most one territory and one
office, and each code occurs once in its table. Facts are stored in the order of area and position, so a
report on one district reads only a small part of the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline import schemas
from plotline.functions.plan import broadcast_if_small
from plotline.functions.text import czech_key, sql_czech_key
from plotline.operators.linking import DICTIONARY_NAME_KEYS_SQL, join_territory, sql_territory_key, with_territory_key
from plotline.sources.dictionaries import TYPED_TERRITORIES_SQL
from plotline.sources.store import TableStore

AREA_ORDER = ["region", "district", "borough", "lat", "lon"]
_LINK = ["territory_code", "office_code", "candidates"]
_STORED = [c for c in schemas.REFRESHED_COLUMNS if c != "territory_code"]
_AFTER_KEY = _STORED.index("territory_key") + 1
FACT_COLUMNS = [*_STORED[:_AFTER_KEY], *_LINK, *_STORED[_AFTER_KEY:], "no_gps", "no_street", "no_territory"]


def property_facts(properties: DataFrame, territories: DataFrame, offices: DataFrame) -> DataFrame:
    """Every property once, with the codes of its territory and office where they are certain.

    Candidates are the active territories of its name and, where they have one, its district. If the municipality of
    some is the property's city, only those remain. The territory is the only one left, the office the one that all name.
    """
    keyed = with_territory_key(properties.drop("territory_code"), territories)
    # Few places are named by many properties, so territories are matched once for each.
    place = ["territory_key", "district", "city"]
    places = keyed.select(place).distinct()
    matched = join_territory(places, territories, "if_present").where("_matched")
    towns = territories.select("territory_code", czech_key("municipality_name").alias("town"))
    matched = matched.join(broadcast_if_small(towns), "territory_code")
    in_town = F.coalesce(F.col("town").isin(czech_key("city"), czech_key(F.split("city", " - ", 2)[0])), F.lit(False))
    found = F.sort_array(F.collect_list(F.struct("in_town", "territory_code", F.col("_t_office_code").alias("office"))), False)
    # A name and district are shared by a few dictionary rows at most.
    groups = matched.withColumn("in_town", in_town).groupBy(place).agg(found.alias("found"))
    groups = groups.withColumn("found", F.filter("found", lambda t: t["in_town"] == F.col("found")[0]["in_town"]))
    same_office = F.forall("found", lambda t: t["office"].eqNullSafe(F.col("found")[0]["office"]))
    links = groups.select(
        *(F.col(c).alias(f"p_{c}") for c in place),
        F.when(F.size("found") == 1, F.col("found")[0]["territory_code"]).alias("territory_code"),
        F.when(same_office, F.col("found")[0]["office"]).alias("office"),
        F.size("found").cast("long").alias("candidates"),
    )
    known = offices.select(F.col("office_code").cast("long")).distinct()
    links = links.join(broadcast_if_small(known), F.col("office") == F.col("office_code"), "left").drop("office")
    here = [F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in place]

    def flag(condition: Column) -> Column:
        return condition.cast("int")

    facts = keyed.join(broadcast_if_small(links), here, "left").withColumns(
        {
            "candidates": F.coalesce("candidates", F.lit(0)),
            "no_gps": flag(F.col("lat").isNull()),
            "no_street": flag(F.col("street").isNull()),
            "no_territory": flag(F.col("candidates").isNull()),
        }
    )
    return facts.select(FACT_COLUMNS)


def broken_links(facts: DataFrame, dimension: DataFrame, code: str) -> DataFrame:
    """Codes of the facts that do not occur exactly once in their table."""
    rows = dimension.groupBy(code).agg(F.count("*").alias("rows"))
    used = facts.where(F.col(code).isNotNull()).select(code).distinct()
    return used.join(rows, code, "left").where("rows IS NULL OR rows <> 1").select(code)


def publish_star_schema(store: TableStore, properties: DataFrame, territories: DataFrame, offices: DataFrame) -> DataFrame:
    """Publish `report_properties`, `report_territories` and `report_offices`; returns the facts.

    Fails if a fact's code does not occur exactly once in its table.
    """
    facts = store.publish(property_facts(properties, territories, offices), "report_properties", AREA_ORDER)
    for name, table, code in (("report_territories", territories, "territory_code"), ("report_offices", offices, "office_code")):
        dimension = store.publish(table.dropDuplicates([code]), name)
        broken = broken_links(facts, dimension, code).first()
        if broken:
            raise RuntimeError(f"{code} {broken[0]} of report_properties is not once in {name}")
    return facts


# The same query as plain SQL (DuckDB dialect), with each property matched by itself.
_CITY, _TOWN = sql_czech_key("s.city"), sql_czech_key("t.municipality_name")
_CITY_PART = sql_czech_key("split_part(s.city, ' - ', 1)")
REPORT_STAR_SCHEMA_SQL = f"""
WITH names AS ({DICTIONARY_NAME_KEYS_SQL}), t AS (SELECT * FROM ({TYPED_TERRITORIES_SQL}) WHERE valid_to IS NULL),
s AS (SELECT * EXCLUDE (territory_code), {sql_territory_key("territory_raw")} AS territory_key FROM property_store),
m AS (SELECT s.id, s.dataset, t.territory_code, t.office_code, coalesce({_TOWN} IN ({_CITY}, {_CITY_PART}), false) AS town FROM s
      JOIN t ON {sql_czech_key("s.territory_key")} = {sql_czech_key("t.territory_name")}
      AND (t.district_name IS NULL OR {sql_czech_key("s.district")} = {sql_czech_key("t.district_name")})),
r AS (SELECT * FROM m QUALIFY town = max(town) OVER (PARTITION BY id, dataset)),
g AS (SELECT id, dataset, count(*) AS candidates, CASE WHEN count(*) = 1 THEN min(territory_code) END AS territory_code,
      CASE WHEN min(office_code) = max(office_code) THEN min(office_code) END AS office FROM r GROUP BY ALL)
SELECT s.*, g.territory_code, o.office_code, coalesce(g.candidates, 0) AS candidates, CAST(lat IS NULL AS INT) AS no_gps,
       CAST(street IS NULL AS INT) AS no_street, CAST(g.candidates IS NULL AS INT) AS no_territory
FROM s LEFT JOIN g USING (id, dataset) LEFT JOIN (SELECT DISTINCT office_code FROM cadastral_offices) o ON o.office_code = g.office"""
