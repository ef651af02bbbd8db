"""Column layouts and types of the property register tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATASETS = ("amenity", "apartment")
PROPERTY_KEY = ["id", "dataset"]

# The thirteen free-text columns that an import row supplies.
PROPERTY_TEXT_COLUMNS = [
    "building_use",
    "region",
    "district",
    "borough",
    "territory_raw",
    "street",
    "city",
    "postcode",
    "gps_text",
    "has_units",
    "ownership",
    "building_type",
    "protection",
]

# Stored properties table.
PROPERTIES = StructType(
    [
        StructField("id", LongType(), False),
        StructField("dataset", StringType(), False),
        StructField("subject_id", LongType()),
        StructField("building_use", StringType()),
        StructField("region", StringType()),
        StructField("district", StringType()),
        StructField("borough", StringType()),
        StructField("territory_raw", StringType()),
        StructField("territory_code", IntegerType()),
        StructField("street", StringType()),
        StructField("city", StringType()),
        StructField("postcode", StringType()),
        StructField("gps_text", StringType()),
        StructField("lat", DecimalType(10, 7)),
        StructField("lon", DecimalType(10, 7)),
        StructField("has_units", StringType()),
        StructField("ownership", StringType()),
        StructField("building_type", StringType()),
        StructField("protection", StringType()),
        StructField("completed_on", DateType()),
        StructField("geocode_match", StringType()),
        StructField("geocode_address", StringType()),
        StructField("geocode_method", StringType()),
        StructField("amenity_count", LongType()),
        StructField("created_at", TimestampNTZType(), False),
        StructField("updated_at", TimestampNTZType(), False),
    ]
)
PROPERTY_COLUMNS = [f.name for f in PROPERTIES.fields]

# Properties table of a refresh: the stored columns plus the derived territory key.
REFRESHED_COLUMNS = PROPERTY_COLUMNS[:8] + ["territory_key"] + PROPERTY_COLUMNS[8:]

# Columns an import row supplies; on a preserving merge they overwrite the stored row.
MERGE_TAKEN_COLUMNS = ["subject_id", *PROPERTY_TEXT_COLUMNS, "lat", "lon", "completed_on", "amenity_count"]

# Cleaned import rows.
CLEAN_ROW_COLUMNS = [
    "batch_id",
    "source_file",
    "line_no",
    "dataset",
    "id",
    "subject_id",
    *PROPERTY_TEXT_COLUMNS,
    "completed_on",
    "exported_at",
    "imported_at",
]

# Raw import rows: everything as text, plus the load bookkeeping.
RAW_ROWS = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("dataset", StringType()),
        StructField("id", StringType()),
        StructField("subject_id", StringType()),
        *[StructField(c, StringType()) for c in PROPERTY_TEXT_COLUMNS],
        StructField("completed_on", StringType()),
        StructField("exported_at", TimestampNTZType()),
        StructField("imported_at", TimestampNTZType()),
    ]
)

# Typed office dictionary.
OFFICES = StructType(
    [
        StructField("office_code", LongType(), False),
        StructField("abbreviation", StringType()),
        StructField("office_type", ByteType(), False),
        StructField("name", StringType(), False),
        StructField("short_name", StringType()),
        StructField("parent_code", LongType()),
        StructField("valid_from", DateType(), False),
        StructField("valid_to", DateType()),
        StructField("company_id", StringType()),
        StructField("phone", StringType()),
        StructField("fax", StringType()),
        StructField("email", StringType()),
        StructField("city", StringType()),
        StructField("borough", StringType()),
        StructField("city_part", StringType()),
        StructField("house_number", StringType()),
        StructField("street", StringType()),
        StructField("street_number", StringType()),
        StructField("postcode", StringType()),
    ]
)
OFFICE_COLUMNS = [f.name for f in OFFICES.fields]

# Typed territory dictionary.
TERRITORIES = StructType(
    [
        StructField("territory_code", LongType(), False),
        StructField("territory_name", StringType(), False),
        StructField("region_code", LongType()),
        StructField("region_name", StringType()),
        StructField("district_code", LongType()),
        StructField("district_name", StringType()),
        StructField("municipality_code", LongType()),
        StructField("municipality_name", StringType()),
        StructField("valid_from", DateType(), False),
        StructField("valid_to", DateType()),
        StructField("office_code", LongType(), False),
        StructField("office_name", StringType()),
    ]
)
TERRITORY_COLUMNS = [f.name for f in TERRITORIES.fields]

# Field order of the raw office file: the table columns plus four ignored fields
# (address type, district, country, code for the public register).
OFFICE_FILE_FIELDS = [
    "office_code",
    "abbreviation",
    "office_type",
    "name",
    "short_name",
    "parent_code",
    "valid_from",
    "valid_to",
    "company_id",
    "phone",
    "fax",
    "email",
    "_address_type",
    "_district",
    "city",
    "borough",
    "city_part",
    "house_number",
    "street",
    "street_number",
    "postcode",
    "_country",
    "_register_code",
]

# Header names of the territory file, and the columns they become.
TERRITORY_HEADER_MAP = {
    "KU_KOD": "territory_code",
    "KU_NAZEV": "territory_name",
    "KRAJ_KOD": "region_code",
    "KRAJ_NAZEV": "region_name",
    "OKRES_KOD": "district_code",
    "OKRES_NAZEV": "district_name",
    "OBEC_KOD": "municipality_code",
    "OBEC_NAZEV": "municipality_name",
    "PLATNOST_OD": "valid_from",
    "PLATNOST_DO": "valid_to",
    "PRARES_KOD": "office_code",
    "PRARES_NAZEV": "office_name",
}

# Source header names of the office file, mapped to table columns.
OFFICE_HEADER_MAP = {
    "KOD": "office_code",
    "ZKRATKA": "abbreviation",
    "TYP_PRAC": "office_type",
    "NAZEV": "name",
    "NAZEV_ZKRACENY": "short_name",
    "NADRIZ_PRAC": "parent_code",
    "PLATNOST_OD": "valid_from",
    "PLATNOST_DO": "valid_to",
    "ICO": "company_id",
    "TELEFON": "phone",
    "FAX": "fax",
    "EMAIL": "email",
    "OBEC": "city",
    "MESTSKY_OBVOD": "borough",
    "CAST_OBCE": "city_part",
    "CISLO_DOMOVNI": "house_number",
    "NAZEV_ULICE": "street",
    "CISLO_ORIENTACNI": "street_number",
    "PSC": "postcode",
}

# Field order of the raw territory file, with five ignored fields.
TERRITORY_FILE_FIELDS = [
    "region_code",
    "region_name",
    "district_code",
    "_nuts4",
    "district_name",
    "municipality_code",
    "municipality_name",
    "territory_code",
    "_office_field",
    "territory_name",
    "_map",
    "_number_series",
    "valid_from",
    "valid_to",
    "office_code",
    "office_name",
    "_note",
]

# Field order of the two property export layouts.
AMENITY_FILE_FIELDS = [
    "id",
    "building_use",
    "region",
    "district",
    "borough",
    "territory_raw",
    "street",
    "city",
    "postcode",
    "gps_text",
    "has_units",
    "ownership",
    "building_type",
    "protection",
    "completed_on",
]
APARTMENT_FILE_FIELDS = [
    "id",
    "subject_id",
    "building_use",
    "region",
    "district",
    "borough",
    "territory_raw",
    "street",
    "city",
    "postcode",
    "gps_text",
    "has_units",
    "ownership",
    "building_type",
    "protection",
]

# Header names of the two layouts as the source exports write them.
PROPERTY_HEADER_MAP = {
    "ID": "id",
    "ID Subjektu": "subject_id",
    "Využití budovy": "building_use",
    "Kraj": "region",
    "Okres": "district",
    "MČ": "borough",
    "Katastrální území": "territory_raw",
    "Ulice č.p./č.e.": "street",
    "Město": "city",
    "PSČ": "postcode",
    "GPS": "gps_text",
    "Vymezené byty": "has_units",
    "Vlastnictví": "ownership",
    "Typ budovy": "building_type",
    "Ochrana": "protection",
    "Datum dokončení RUIAN": "completed_on",
}

# Default run time stamp of merge and enrichment jobs: a fixed value, so that a
# re-run over the same inputs reproduces the same tables.
DEFAULT_RUN_TIME = "2025-01-01 00:00:00"
