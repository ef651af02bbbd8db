"""Merges, checks, work lists, area slices and address lookups against rows worked out by hand.

All properties, names and addresses here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from plotline import schemas
from plotline.operators import checks, geocoding, report

OLD, NOW = dt.datetime(2020, 1, 1), dt.datetime(2024, 5, 6, 7, 8)
PLACE = {"lat": Decimal("49.1000000"), "lon": Decimal("16.2000000")}


def properties(spark, *rows):
    """Stored amenities; columns that a row does not name are null."""
    common = {"dataset": "amenity", "created_at": OLD, "updated_at": OLD}
    return spark.createDataFrame([[(common | row).get(c) for c in schemas.PROPERTY_COLUMNS] for row in rows], schemas.PROPERTIES)


def stored(spark):
    looked_up = {"territory_code": 7, "geocode_address": "Dubová 1, Brno", "geocode_method": "forward"}
    return properties(
        spark,
        {"id": 1, "street": "Dubová 1", "city": "Brno", "amenity_count": 4} | PLACE | looked_up,
        {"id": 2, "street": "Lipová 2"} | looked_up,
        {"id": 3, "street": "Javorová 3", "amenity_count": 9},
    )


def imported(spark):
    """Property 1 moved and lost its city, 2 is as before, 3 is not in the import, 4 is new."""
    rows = properties(spark, {"id": 1, "street": "Dubová 11"} | PLACE, {"id": 2, "street": "Lipová 2"}, {"id": 4, "city": "Zlín"})
    return rows.select(*schemas.PROPERTY_KEY, *schemas.MERGE_TAKEN_COLUMNS)


def merged_rows(df):
    columns = ["id", "street", "city", "lat", "territory_code", "geocode_method", "amenity_count", "created_at", "updated_at"]
    return [tuple(row) for row in df.select(columns).orderBy("id").collect()]


def test_repeated_and_missing_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a"), (2, None), (2, None)], "id int, kind string")
    found = {tuple(row) for row in checks.check_primary_key(rows, ["id", "kind"]).collect()}
    assert found == {(1, "a", 2), (None, "a", 1), (2, None, 2)}


def test_every_broken_column_rule_is_listed_once(spark):
    rows = spark.createDataFrame([(1, None), (2, "long"), (2, "long"), (3, "ok")], "id int, name string")
    rules = [F.when(F.col("name").isNull(), "required"), F.when(F.length("name") > 2, "length"), F.when(F.col("id") > 1, "id")]
    found = sorted(tuple(row) for row in checks.check_columns(rows, ["id"], rules).collect())
    assert found == [(1, "required"), (2, "id"), (2, "length"), (3, "id")]


def test_limited_work_lists_start_with_the_lowest_keys(spark):
    rows = properties(
        spark,
        {"id": 6, "city": "Zlín"},
        {"id": 5, "street": "Lipová 3", "city": "Brno"},
        {"id": 4, "city": "Praha", "postcode": "110 00"},
        {"id": 3},  # nothing to look up
        {"id": 2, "city": "Brno"} | PLACE,
        {"id": 1} | PLACE,
        {"id": 0, "street": "Dubová 1"} | PLACE,
    )
    forward = geocoding.forward_worklist(rows, limit=2).select("id", "query").collect()
    assert sorted(map(tuple, forward)) == [(4, "Praha, 110 00"), (5, "Lipová 3, Brno")]
    assert [row["id"] for row in geocoding.reverse_worklist(rows, limit=1).collect()] == [1]
    assert {row["id"] for row in geocoding.reverse_worklist(rows).collect()} == {1, 2}


def test_area_lists_narrow_each_other(spark):
    rows = [(1, "North", "A", "x"), (2, "North", "B", None), (3, "South", "A", "x"), (4, None, "A", "x"), (5, "North", "C", "x")]
    table = spark.createDataFrame(rows, "id int, region string, district string, borough string")

    def ids(**lists):
        return {row["id"] for row in report.area_report(table, **lists).collect()}

    assert ids() == {1, 2, 3, 4, 5}
    assert ids(regions=["North", "East"], districts=["A", "B"]) == {1, 2}
    assert ids(boroughs=["x"], regions=["North", "South"]) == {1, 3, 5}
    assert ids(districts=[]) == set()


def test_the_best_point_of_an_address_is_found(spark):
    wanted = [(1, "apartment", "LIPOVA 3,  brno"), (2, "apartment", "Lipová 33, Brno"), (3, "amenity", "Lipová 3, Brno")]
    points = [
        (10, "Lipová 3", "Brno", 2, 1.0),
        (12, "Lipová 3", "Brno", 1, 2.0),
        (11, "lipová 3", "Brno", 1, 3.0),
        (9, "Lipová 3", "Zlín", 1, 4.0),
    ]
    gazetteer = spark.createDataFrame(points, "place_id long, street string, city string, rank int, lat double").withColumns(
        {"lon": F.lit(16.0), "postcode": F.lit(None).cast("string"), "type": F.lit("address")}
    )
    found = geocoding.forward_geocode_gazetteer(spark.createDataFrame(wanted, "id long, dataset string, query string"), gazetteer)
    rows = sorted(found.select("id", "lat", "street", "match_type").collect())
    assert list(map(tuple, rows)) == [(1, 3.0, "lipová 3", "address"), (2, None, None, None), (3, 3.0, "lipová 3", "address")]
