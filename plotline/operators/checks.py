"""Integrity checks that Parquet does not enforce: keys and column rules.

Each check returns the offending rows. Rules are evaluated in one narrow
projection; only violations (normally few) reach the final de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline.functions.plan import broadcast_if_small

from plotline.sources.dictionaries import TYPED_OFFICES_SQL, TYPED_TERRITORIES_SQL

# Maximum text lengths, in characters, of the stored properties table.
PROPERTY_MAX_LENGTHS = {
    "postcode": 10,
    "has_units": 10,
    "geocode_method": 10,
    "ownership": 50,
    "geocode_match": 50,
    "gps_text": 60,
    "street": 150,
    "city": 150,
    "protection": 200,
    "geocode_address": 300,
    "building_use": 100,
    "region": 100,
    "district": 100,
    "borough": 100,
    "territory_raw": 100,
    "building_type": 100,
}
PROPERTY_REQUIRED = ("id", "dataset", "created_at", "updated_at")

# Maximum text lengths and required columns of the two dictionaries.
OFFICE_MAX_LENGTHS = {
    "abbreviation": 20,
    "company_id": 20,
    "house_number": 20,
    "street_number": 20,
    "postcode": 10,
    "phone": 50,
    "fax": 50,
    "name": 200,
    "short_name": 100,
    "email": 100,
    "city": 100,
    "borough": 100,
    "city_part": 100,
    "street": 100,
}
OFFICE_REQUIRED = ("office_code", "office_type", "name", "valid_from")
TERRITORY_MAX_LENGTHS = {
    "territory_name": 100,
    "region_name": 100,
    "district_name": 100,
    "municipality_name": 100,
    "office_name": 200,
}
TERRITORY_REQUIRED = ("territory_code", "territory_name", "valid_from", "office_code")


def rule_checks(
    required: tuple[str, ...] = (),
    max_lengths: dict[str, int] | None = None,
    enums: dict[str, tuple[str, ...]] | None = None,
    minimums: dict[str, int] | None = None,
) -> list[Column]:
    """One nullable rule-name column per rule: the name when the row breaks it."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in required]
    for c, values in (enums or {}).items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), F.lit(f"enum:{c}")))
    for c, limit in (max_lengths or {}).items():
        checks.append(F.when(F.char_length(F.col(c)) > F.lit(limit), F.lit(f"length:{c}")))
    for c, low in (minimums or {}).items():
        checks.append(F.when(F.col(c) < F.lit(low), F.lit(f"range:{c}")))
    return checks


def check_columns(df: DataFrame, keys: list[str], checks: list[Column]) -> DataFrame:
    """Rows of (keys..., rule) for every rule a row breaks, de-duplicated."""
    return (
        df.select(*keys, F.explode(F.array_compact(F.array(*checks))).alias("rule"))
        .dropDuplicates([*keys, "rule"])
    )


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, or with a null part, and how many
    rows hold each (null keys grouped together)."""
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter((F.col("rows") > 1) | null_part)
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Child rows whose key names no parent row."""
    return child.join(broadcast_if_small(parent.select(on).distinct()), on, "left_anti")


def property_column_violations(properties: DataFrame) -> DataFrame:
    """Stored properties breaking a required, label, length or range rule."""
    checks = rule_checks(
        PROPERTY_REQUIRED,
        PROPERTY_MAX_LENGTHS,
        {"dataset": ("amenity", "apartment"), "geocode_method": ("forward", "reverse")},
        {"amenity_count": 0},
    )
    return check_columns(properties, ["id", "dataset"], checks)


def dictionary_column_violations(offices: DataFrame, territories: DataFrame) -> DataFrame:
    """Typed dictionary rows breaking a required-column or length rule."""
    o = check_columns(
        offices.withColumnRenamed("office_code", "code").withColumn("office_code", F.col("code")),
        ["code"],
        rule_checks(OFFICE_REQUIRED, OFFICE_MAX_LENGTHS),
    ).select(F.lit("offices").alias("dictionary"), "code", "rule")
    t = check_columns(
        territories.withColumn("code", F.col("territory_code")),
        ["code"],
        rule_checks(TERRITORY_REQUIRED, TERRITORY_MAX_LENGTHS),
    ).select(F.lit("territories").alias("dictionary"), "code", "rule")
    return o.unionByName(t)


def dictionary_key_violations(offices: DataFrame, territories: DataFrame) -> DataFrame:
    """Null or repeated codes in the office and territory dictionaries."""
    o = check_primary_key(offices.select(F.col("office_code").alias("code")), ["code"])
    t = check_primary_key(territories.select(F.col("territory_code").alias("code")), ["code"])
    return o.select(F.lit("offices").alias("dictionary"), "code", "rows").unionByName(
        t.select(F.lit("territories").alias("dictionary"), "code", "rows")
    )


# The same query as plain SQL (DuckDB dialect) over the raw tables, used to check results
# against an independent engine.


def _sql_rules(required, max_lengths, enums=None, minimums=None) -> list[str]:
    rules = [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in required]
    for c, values in (enums or {}).items():
        vals = ", ".join(f"'{v}'" for v in values)
        rules.append(f"CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({vals}) THEN 'enum:{c}' END")
    rules += [f"CASE WHEN length({c}) > {n} THEN 'length:{c}' END" for c, n in max_lengths.items()]
    rules += [f"CASE WHEN {c} < {n} THEN 'range:{c}' END" for c, n in (minimums or {}).items()]
    return rules


def _sql_violations(source: str, keys: str, rules: list[str]) -> str:
    return (
        f"SELECT DISTINCT {keys}, rule FROM (SELECT {keys}, unnest(list_filter([{', '.join(rules)}], lambda x: x IS NOT NULL)) AS rule "
        f"FROM ({source}))"
    )


PROPERTY_COLUMN_VIOLATIONS_SQL = _sql_violations(
    "SELECT * FROM property_store",
    "id, dataset",
    _sql_rules(
        PROPERTY_REQUIRED,
        PROPERTY_MAX_LENGTHS,
        {"dataset": ("amenity", "apartment"), "geocode_method": ("forward", "reverse")},
        {"amenity_count": 0},
    ),
)

DICTIONARY_COLUMN_VIOLATIONS_SQL = (
    "SELECT 'offices' AS dictionary, code, rule FROM ("
    + _sql_violations(f"SELECT *, office_code AS code FROM ({TYPED_OFFICES_SQL})", "code", _sql_rules(OFFICE_REQUIRED, OFFICE_MAX_LENGTHS))
    + ") UNION ALL SELECT 'territories', code, rule FROM ("
    + _sql_violations(
        f"SELECT *, territory_code AS code FROM ({TYPED_TERRITORIES_SQL})", "code", _sql_rules(TERRITORY_REQUIRED, TERRITORY_MAX_LENGTHS)
    )
    + ")"
)

PROPERTY_KEY_VIOLATIONS_SQL = """
SELECT id, dataset, count(*) AS rows FROM property_store GROUP BY id, dataset
HAVING count(*) > 1 OR id IS NULL OR dataset IS NULL"""

DICTIONARY_KEY_VIOLATIONS_SQL = """
SELECT 'offices' AS dictionary, office_code AS code, count(*) AS rows FROM cadastral_offices GROUP BY office_code
HAVING count(*) > 1 OR office_code IS NULL
UNION ALL
SELECT 'territories', territory_code, count(*) FROM cadastral_territories GROUP BY territory_code
HAVING count(*) > 1 OR territory_code IS NULL"""
