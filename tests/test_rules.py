"""Edge cases of the cleaning, parsing, key and write-back rules on made-up rows.

All names, addresses, coordinates and geocoder answers here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from plotline.functions.geo import parse_gps
from plotline.functions.text import clean_text, czech_key, parse_day_month_year, parse_whole_number, strip_last_suffix
from plotline.operators import geocoding
from plotline.operators.linking import office_address, with_territory_key


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_text_and_numbers(spark):
    values = [" 12 ", "12.0", "NA", "", "NaN", "\t7 ", "1.5", None, "NaT"]
    assert one_column(spark, values, clean_text) == ["12", "12.0", "NA", None, None, "7", "1.5", None, None]
    assert one_column(spark, values, lambda c: parse_whole_number(clean_text(c))) == [12, 12, None, None, None, 7, None, None, None]


def test_day_month_year(spark):
    got = one_column(spark, ["1.2.2020", "31.02.2020", "NaT", "2020-02-01", "01.12.1999"], parse_day_month_year)
    assert got == [dt.date(2020, 2, 1), None, None, None, dt.date(1999, 12, 1)]


def test_gps(spark):
    df = spark.createDataFrame(
        [("N 49.12345675 E 15.5",), ("49.1 15.5",), ("N x E 15.5",), ("N 49,1 E 15,5",), (None,), ("n 49.1 e 15.2",)], "g string"
    )
    lat, lon = parse_gps("g")
    got = [tuple(r) for r in df.select(lat, lon).collect()]
    assert got[0] == (Decimal("49.1234568"), Decimal("15.5000000"))
    assert all(r == (None, None) for r in got[1:])
    lat_i, _ = parse_gps("g", ignore_case=True)
    assert df.select(lat_i).collect()[5][0] == Decimal("49.1000000")


def test_suffix_and_czech_key(spark):
    got = one_column(spark, ["Lhota - Ves", "A-B-C", "Lhota", None, "Lhota – Ves"], strip_last_suffix)
    assert got == ["Lhota", "A-B", "Lhota", None, "Lhota – Ves"]
    keys = one_column(spark, ["ÚDOLÍ", "udoli", "Řeka", "Reka"], czech_key)
    assert keys[0] == keys[1] and keys[2] != keys[3]


def test_territory_key(spark):
    territories = spark.createDataFrame([("Horní-Lhota",), ("A",), ("Lhota",)], "territory_name string")
    raw = ["Lhota", "Lhota - Ves", None, "Horní-Lhota - Ves", "Lhota - Ves II-Jih", "Horní-Lhota", "A-B-C-D"]
    df = spark.createDataFrame([(v,) for v in raw], "territory_raw string")
    got = {r.territory_raw: r.territory_key for r in with_territory_key(df, territories).collect()}
    assert got == {
        "Lhota": "Lhota",
        "Lhota - Ves": "Lhota",
        None: None,
        "Horní-Lhota - Ves": "Horní-Lhota",
        "Lhota - Ves II-Jih": "Lhota",
        "Horní-Lhota": "Horní",
        "A-B-C-D": "A-B",
    }


def test_office_address(spark):
    df = spark.createDataFrame(
        [("Lipová", "12", "110 00", "Brodec"), (None, None, None, None), (None, "3", None, "Ves")],
        "street string, house_number string, postcode string, city string",
    )
    assert [r[0] for r in df.select(office_address()).collect()] == ["Lipová 12, 110 00 Brodec", "", "3, Ves"]


def test_pick_candidate(spark):
    # Made-up geocoder answers.
    bodies = [
        ('{"items":[{"name":"P","type":"poi"},{"name":"A","type":"regional.address"}]}', "reverse", 200),
        ('{"items":[{"name":"P1","type":"poi"},{"name":"P2","type":"poi"}]}', "reverse", 200),
        ('{"items":[]}', "reverse", 200),
        ('{"items":[{"name":"F","type":"poi"}', "forward", 200),
        ('{"items":[{"name":"F","type":"poi"}]}', "forward", 429),
        ('{"items":[{"name":"X","type":"poi"},{"name":"Y","type":"regional.address"}]}', "forward", 200),
    ]
    df = spark.createDataFrame(
        [(i, i, "apartment", m, dt.datetime(2024, 1, 1), s, b) for i, (b, m, s) in enumerate(bodies)],
        "response_id long, property_id long, dataset string, method string, requested_at timestamp_ntz, status int, body string",
    )
    got = {r.response_id: r.street for r in geocoding.parse_geocode_responses(df).collect()}
    assert got == {0: "A", 1: "P1", 2: None, 3: None, 4: None, 5: "X"}
    summary = {r.method: (r.hits, r.empty, r.failed) for r in geocoding.geocode_attempt_summary(df).collect()}
    assert summary == {"reverse": (2, 1, 0), "forward": (1, 0, 2)}


def _store(spark, rows):
    return spark.createDataFrame(
        rows,
        "id long, dataset string, street string, city string, postcode string, lat decimal(10,7), lon decimal(10,7), "
        "geocode_match string, geocode_method string, updated_at timestamp_ntz",
    )


def test_forward_miss_keeps_address(spark):
    t0, now = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    store = _store(spark, [(1, "amenity", "Lipová 1", "Brodec", None, None, None, None, None, t0)])
    results = spark.createDataFrame(
        [(1, "amenity", False, None, None, None, None, None, None)],
        "id long, dataset string, found boolean, lat double, lon double, street string, city string, postcode string, match_type string",
    )
    row = geocoding.apply_forward(store, results, now).collect()[0]
    assert (row.street, row.city, row.lat, row.geocode_method, row.updated_at) == ("Lipová 1", "Brodec", None, "forward", now)


def test_reverse_miss_with_and_without_keep(spark):
    t0, now = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    store = _store(spark, [(1, "apartment", None, "Brodec", "110 00", Decimal("50.1"), Decimal("14.4"), "poi", None, t0)])
    results = spark.createDataFrame(
        [(1, "apartment", False, None, None, None, None)],
        "id long, dataset string, found boolean, street string, city string, postcode string, match_type string",
    )
    kept = geocoding.apply_reverse(store, results, now, keep_on_miss=True).collect()[0]
    assert (kept.city, kept.postcode, kept.geocode_match, kept.geocode_method) == ("Brodec", "110 00", None, "reverse")
    lost = geocoding.apply_reverse(store, results, now, keep_on_miss=False).collect()[0]
    assert (lost.city, lost.postcode, lost.lat) == (None, None, Decimal("50.1000000"))


def test_cleaning_profiles(spark):
    import pytest
    from pyspark.errors import PySparkException

    from plotline import schemas
    from plotline.operators.cleaning import clean_property_rows

    row = {c: None for c in schemas.RAW_ROWS.fieldNames()}
    row.update(batch_id=1, source_file="f.csv", line_no=2, dataset="amenity", id=" 12\t", street="\tNaN ", completed_on="31.02.2020")
    raw = spark.createDataFrame([tuple(row[c] for c in schemas.RAW_ROWS.fieldNames())], schemas.RAW_ROWS)
    default = clean_property_rows(raw).first()
    assert (default.id, default.street, default.completed_on) == (12, None, None)
    spaces = clean_property_rows(raw, whitespace="spaces", tokens=("",)).first()
    assert (spaces.id, spaces.street) == (None, "\tNaN")
    with pytest.raises(PySparkException, match="unreadable completed_on"):
        clean_property_rows(raw, errors="raise").collect()


def test_territory_match_edges(spark):
    from plotline.operators.report import property_report
    from plotline.sources.dictionaries import type_offices, type_territories

    territories = type_territories(
        spark.createDataFrame(
            [
                (1, "Lhota", None, None, 10, "Okres A", None, None, "1.1.2000", "1.1.2010", 100, None),
                (2, "Ves", None, None, 11, "Okres B", None, None, "1.1.2000", "", 100, None),
                (3, "Praha", None, None, None, "", None, None, "1.1.2000", "", 100, None),
                (4, "Hora", None, None, 12, "Okres C", None, None, "1.1.2000", "", 101, None),
                (5, "Hora", None, None, 12, "Okres C", None, None, "1.1.2000", "", 125, None),
            ],
            "territory_code long, territory_name string, region_code long, region_name string, district_code long, "
            "district_name string, municipality_code long, municipality_name string, valid_from string, valid_to string, "
            "office_code long, office_name string",
        )
    )
    offices = type_offices(
        spark.createDataFrame(
            [(100, "A", 1, "Úřad A", "A", None, "1.1.2000", "", "", "1", "", "a@x", "Brodec", "", "", "12", "Lipová", "", "110 00"),
             (101, "B", 1, "Úřad B", "B", None, "1.1.2000", "", "", "2", "", "b@x", "", "", "", "", "", "", "")],
            "office_code long, abbreviation string, office_type byte, name string, short_name string, parent_code long, "
            "valid_from string, valid_to string, company_id string, phone string, fax string, email string, city string, "
            "borough string, city_part string, house_number string, street string, street_number string, postcode string",
        )
    )
    props = spark.createDataFrame(
        [(1, "amenity", "Lhota", "Okres A"), (2, "amenity", "Ves", "Okres X"), (3, "amenity", "Praha", "Praha 6"),
         (4, "amenity", "Hora - Dvůr", "okres c"), (5, "amenity", None, "Okres A")],
        "id long, dataset string, territory_raw string, district string",
    )
    for c in ("subject_id", "amenity_count"):
        props = props.withColumn(c, F.lit(None).cast("long"))
    for c in ("building_use", "region", "borough", "street", "city", "postcode", "gps_text", "has_units", "ownership",
              "building_type", "protection", "geocode_match", "geocode_address"):
        props = props.withColumn(c, F.lit(None).cast("string"))
    props = props.withColumns({"lat": F.lit(None).cast("decimal(10,7)"), "lon": F.lit(None).cast("decimal(10,7)"),
                               "completed_on": F.lit(None).cast("date"), "territory_code": F.lit(None).cast("int"),
                               "created_at": F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz"),
                               "updated_at": F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")})
    rows = property_report(props, territories, offices).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    # Historic only, another district, a blank dictionary district, a null name: unmatched.
    for i in (1, 2, 3, 5):
        assert [(r.no_territory, r.office_address) for r in by_id[i]] == [(1, "")]
    # Two active rows with the same name and district: two report rows, one with an office that is missing.
    four = sorted((r.territory_code, r.office_code, r.office_address, r.no_territory) for r in by_id[4])
    assert four == [(4, 101, "", 0), (5, None, "", 0)]


def test_ratio_and_diversity_edges(spark):
    from plotline.operators.report import amenity_diversity_by_district, service_ratio_by_district

    df = spark.createDataFrame(
        [("D1", "amenity", None), ("D1", "amenity", None), ("D2", "apartment", "x"), ("D3", "amenity", "a"),
         ("D3", "amenity", None), ("D3", "apartment", None), (None, "amenity", "b")],
        "district string, dataset string, building_use string",
    )
    ratio = {r.district: (r.amenities, r.apartments, r.service_ratio) for r in service_ratio_by_district(df).collect()}
    assert ratio == {"D1": (2, 0, None), "D2": (0, 1, None), "D3": (2, 1, 2.0), None: (1, 0, None)}
    uses = {r.district: r.uses for r in amenity_diversity_by_district(df).collect()}
    assert uses == {"D1": 1, "D2": None, "D3": 2, None: 1}
