"""Linking properties to cadastral territories and offices.

The dictionaries are fixed-size national registers, so every lookup here is a
broadcast hash join and the property data is never shuffled for linking; the
broadcast is hinted only after Catalyst's size estimate of the dictionary side
is checked against a limit (see functions.plan), else Spark picks a shuffle join. Names are
compared under Czech case- and accent-insensitive equality through a folded key
column (see czech_key), which keeps the joins plain equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.functions.plan import broadcast_if_small

from plotline.functions.text import (
    czech_key,
    sql_czech_key,
    sql_strip_last_suffix,
    sql_strip_space,
    strip_last_suffix,
    strip_space,
)
from plotline.operators.cleaning import CLEAN_TEXT_ROWS_SQL, LATEST_IMPORT_ROWS_SQL
from plotline.sources.dictionaries import TYPED_OFFICES_SQL, TYPED_TERRITORIES_SQL


def dictionary_name_keys(territories: DataFrame) -> DataFrame:
    """Distinct folded keys of all territory names, historic rows included."""
    return (
        territories.select(czech_key(strip_space("territory_name")).alias("_name_key"))
        .filter(F.col("_name_key").isNotNull())
        .distinct()
    )


def dictionary_exact_names(territories: DataFrame) -> DataFrame:
    """Distinct stripped territory names, compared as exact text."""
    return (
        territories.select(strip_space("territory_name").alias("_name_key"))
        .filter(F.col("_name_key").isNotNull())
        .distinct()
    )


def with_territory_key(
    df: DataFrame,
    territories: DataFrame,
    raw_col: str = "territory_raw",
    out_col: str = "territory_key",
    exact: bool = False,
) -> DataFrame:
    """Add the territory join key derived from the raw territory name.

    One suffix is always cut. If the result is unknown to the dictionary (any
    row, historic included) and still has a hyphen, a second suffix is cut;
    never a third. Known means Czech-equal, or equal as text when exact is set.
    """
    fold = (lambda c: c) if exact else czech_key
    names = dictionary_exact_names(territories) if exact else dictionary_name_keys(territories)
    first = "_first_strip"
    staged = df.withColumn(first, strip_last_suffix(F.col(raw_col)))
    joined = staged.join(
        broadcast_if_small(names.withColumn("_known", F.lit(True))),
        fold(F.col(first)) == F.col("_name_key"),
        "left",
    )
    key = F.when(
        F.col("_known").isNull() & F.col(first).contains("-"),
        strip_last_suffix(F.col(first)),
    ).otherwise(F.col(first))
    return joined.withColumn(out_col, key).drop(first, "_name_key", "_known")


def strip_territory_suffix(texts: DataFrame) -> DataFrame:
    """Distinct cleaned raw territory names with their first strip."""
    return texts.select("territory_raw").distinct().withColumn("stripped", strip_last_suffix("territory_raw"))


def resolve_territory_key(texts: DataFrame, territories: DataFrame) -> DataFrame:
    """Distinct cleaned raw territory names with their territory key."""
    return with_territory_key(texts.select("territory_raw").distinct(), territories)


def flag_known_key(df: DataFrame, territories: DataFrame, key_col: str = "territory_key", exact: bool = False) -> DataFrame:
    """Add `key_known`: whether the key names any dictionary territory."""
    fold = (lambda c: c) if exact else czech_key
    names = dictionary_exact_names(territories) if exact else dictionary_name_keys(territories)
    return (
        df.join(broadcast_if_small(names.withColumn("key_known", F.lit(True))), fold(F.col(key_col)) == F.col("_name_key"), "left")
        .withColumn("key_known", F.coalesce("key_known", F.lit(False)))
        .drop("_name_key")
    )


def unmatched_territory_keys(keyed: DataFrame, territories: DataFrame) -> DataFrame:
    """Territory keys that no dictionary name matches, with the number of
    property keys carrying each."""
    names = dictionary_name_keys(territories)
    return (
        keyed.filter(F.col("territory_key").isNotNull())
        .join(broadcast_if_small(names), czech_key(F.col("territory_key")) == F.col("_name_key"), "left_anti")
        .groupBy("territory_key")
        .agg(F.count_distinct("id", "dataset").alias("properties"))
    )


def distinct_territory_names(territories: DataFrame) -> DataFrame:
    """Distinct stripped territory names with their row and active-row counts."""
    return (
        territories.select(
            strip_space("territory_name").alias("territory_name"),
            F.coalesce(strip_space(F.col("valid_to").cast("string")), F.lit("")).alias("valid_to"),
        )
        .filter(F.col("territory_name").isNotNull() & (F.col("territory_name") != ""))
        .groupBy("territory_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("valid_to") == "").alias("active"),
        )
    )


def ambiguous_territory_names(territories: DataFrame) -> DataFrame:
    """Active (name, district) pairs held by two or more active rows."""
    return (
        territories.filter(F.col("valid_to").isNull() & F.col("district_name").isNotNull())
        .groupBy("territory_name", "district_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("territory_code").alias("min_code"),
            F.max("territory_code").alias("max_code"),
        )
        .filter(F.col("rows") >= 2)
    )


def orphan_territory_offices(territories: DataFrame, offices: DataFrame) -> DataFrame:
    """Territories whose office code names no office (historic rows included)."""
    return territories.join(broadcast_if_small(offices.select("office_code")), "office_code", "left_anti").select(
        "territory_code", strip_space("territory_name").alias("territory_name"), "office_code"
    )


def join_territory(
    df: DataFrame,
    territories: DataFrame,
    district_rule: str = "strict",
) -> DataFrame:
    """Left-join each property to every active territory of the same name.

    district_rule 'strict' also requires Czech-equal districts, where a null on
    either side never matches; 'if_present' does so only where the territory has a
    district, which those of the capital lack; 'ignore' matches on the name alone. A property
    matched to several rows appears once per match; an unmatched one once,
    with null territory columns and `_matched` false. The territory's office
    code comes along as `_t_office_code`, for join_office.
    """
    active = territories.filter(F.col("valid_to").isNull()).select(
        czech_key("territory_name").alias("_t_name"),
        czech_key("district_name").alias("_t_district"),
        "territory_code",
        "territory_name",
        F.col("office_code").alias("_t_office_code"),
    )
    cond = czech_key(F.col("territory_key")) == F.col("_t_name")
    same_district = czech_key(F.col("district")) == F.col("_t_district")
    if district_rule == "strict":
        cond = cond & same_district
    elif district_rule == "if_present":
        cond = cond & (F.col("_t_district").isNull() | same_district)
    elif district_rule != "ignore":
        raise ValueError(f"unknown district rule {district_rule!r}")
    return (
        df.join(broadcast_if_small(active.withColumn("_matched", F.lit(True))), cond, "left")
        .withColumn("_matched", F.coalesce("_matched", F.lit(False)))
        .drop("_t_name", "_t_district")
    )


def office_address(street="street", house_number="house_number", postcode="postcode", city="city"):
    """'street number, postcode city', leaving out missing parts; '' if none."""
    first = F.concat_ws(" ", F.col(street), F.col(house_number))
    second = F.concat_ws(" ", F.col(postcode), F.col(city))
    return F.concat_ws(", ", F.nullif(first, F.lit("")), F.nullif(second, F.lit("")))


def office_addresses(offices: DataFrame) -> DataFrame:
    """Each office's postal address."""
    return offices.select("office_code", office_address().alias("office_address"))


def office_lookup(offices: DataFrame) -> DataFrame:
    """Office columns as the report carries them, keyed by office_code."""
    return offices.select(
        F.col("office_code").alias("_o_code"),
        F.col("name").alias("office_name"),
        F.col("phone").alias("office_phone"),
        F.col("email").alias("office_email"),
        office_address().alias("_o_address"),
    )


def territory_match_flag(df: DataFrame, territories: DataFrame) -> DataFrame:
    """Add `_matched`: whether some active territory has the property's
    territory key as name and its district, both Czech-equal (nulls never
    match). Joins a distinct set of keys, so rows are never repeated."""
    active = (
        territories.filter(F.col("valid_to").isNull())
        .select(czech_key("territory_name").alias("_t_name"), czech_key("district_name").alias("_t_district"))
        .filter(F.col("_t_name").isNotNull() & F.col("_t_district").isNotNull())
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    cond = (czech_key(F.col("territory_key")) == F.col("_t_name")) & (czech_key(F.col("district")) == F.col("_t_district"))
    return (
        df.join(broadcast_if_small(active), cond, "left")
        .withColumn("_matched", F.coalesce("_matched", F.lit(False)))
        .drop("_t_name", "_t_district")
    )


def join_office(df: DataFrame, offices: DataFrame, code_col: str = "_t_office_code") -> DataFrame:
    """Left-join the office named by the territory's office code (validity not
    checked). office_code is the office's own code, so it is null when no
    office matches, and office_address is then ''."""
    return (
        df.join(broadcast_if_small(office_lookup(offices)), F.col(code_col) == F.col("_o_code"), "left")
        .withColumn("office_code", F.col("_o_code"))
        .withColumn("office_address", F.coalesce("_o_address", F.lit("")))
        .drop("_o_code", "_o_address", code_col)
    )


# The same query as plain SQL (DuckDB dialect) over the raw tables, used to check results
# against an independent engine.

# Folded keys of all dictionary names, historic rows included.
DICTIONARY_NAME_KEYS_SQL = (
    f"SELECT DISTINCT {sql_czech_key('territory_name')} AS k FROM ({TYPED_TERRITORIES_SQL}) WHERE territory_name IS NOT NULL"
)


def sql_territory_key(raw: str, names_cte: str = "names") -> str:
    """SQL for the territory key of `raw`, given a CTE of folded dictionary keys."""
    first = sql_strip_last_suffix(raw)
    return (
        f"(CASE WHEN NOT EXISTS (SELECT 1 FROM {names_cte} WHERE {names_cte}.k = {sql_czech_key(first)}) "
        f"AND contains({first}, '-') THEN {sql_strip_last_suffix(first)} ELSE {first} END)"
    )


STRIP_TERRITORY_SUFFIX_SQL = (
    f"SELECT territory_raw, {sql_strip_last_suffix('territory_raw')} AS stripped "
    f"FROM (SELECT DISTINCT territory_raw FROM ({CLEAN_TEXT_ROWS_SQL}))"
)

RESOLVE_TERRITORY_KEY_SQL = f"""
WITH names AS ({DICTIONARY_NAME_KEYS_SQL})
SELECT territory_raw, {sql_territory_key('territory_raw')} AS territory_key
FROM (SELECT DISTINCT territory_raw FROM ({CLEAN_TEXT_ROWS_SQL}))"""

UNMATCHED_TERRITORY_KEYS_SQL = f"""
WITH names AS ({DICTIONARY_NAME_KEYS_SQL}),
keyed AS (SELECT id, dataset, {sql_territory_key('territory_raw')} AS territory_key FROM ({LATEST_IMPORT_ROWS_SQL}))
SELECT territory_key, count(DISTINCT (id, dataset)) AS properties FROM keyed
WHERE territory_key IS NOT NULL AND {sql_czech_key('territory_key')} NOT IN (SELECT k FROM names)
GROUP BY territory_key"""

DISTINCT_TERRITORY_NAMES_SQL = f"""
SELECT n AS territory_name, count(*) AS rows, count(*) FILTER (WHERE valid_to IS NULL OR {sql_strip_space('valid_to')} = '') AS active
FROM (SELECT {sql_strip_space('territory_name')} AS n, valid_to FROM cadastral_territories)
WHERE n IS NOT NULL AND n <> '' GROUP BY n"""

AMBIGUOUS_TERRITORY_NAMES_SQL = f"""
SELECT territory_name, district_name, count(*) AS rows, min(territory_code) AS min_code, max(territory_code) AS max_code
FROM ({TYPED_TERRITORIES_SQL}) WHERE valid_to IS NULL AND district_name IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

ORPHAN_TERRITORY_OFFICES_SQL = f"""
SELECT territory_code, {sql_strip_space('territory_name')} AS territory_name, office_code FROM cadastral_territories t
WHERE NOT EXISTS (SELECT 1 FROM cadastral_offices o WHERE o.office_code = t.office_code)"""

SQL_OFFICE_ADDRESS = (
    "concat_ws(', ', nullif(concat_ws(' ', street, house_number), ''), nullif(concat_ws(' ', postcode, city), ''))"
)

OFFICE_ADDRESSES_SQL = f"SELECT office_code, {SQL_OFFICE_ADDRESS} AS office_address FROM ({TYPED_OFFICES_SQL})"
