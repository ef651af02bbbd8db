"""The address found at a position, where properties and gazetteer points are crowded or lie near a pole."""

import math
import random

import pytest
from pyspark.sql import functions as F

from plotline import schemas
from plotline.functions.geo import KM_PER_DEGREE
from plotline.operators import geocoding, spatial

WORKLIST = "id bigint, dataset string, lat double, lon double"
POINTS = "place_id bigint, lat double, lon double, street string, city string, postcode string, type string"


def _best(place, points, km):
    """The same rule over all points, one by one."""
    _, _, lat, lon = place

    def rank(point):
        dy, dx = (point[1] - lat) * KM_PER_DEGREE, (point[2] - lon) * KM_PER_DEGREE * math.cos(math.radians(lat))
        return point[6] != geocoding.ADDRESS_TYPE, math.sqrt(dy * dy + dx * dx), point[0]

    return min((rank(p) + (p[3],) for p in points if rank(p)[1] <= km), default=(None,))[-1]


@pytest.mark.parametrize("most", [5, 50_000])
def test_best_point_equals_nested_loop(spark, most):
    rng = random.Random(3)
    centres = [(50.0, 14.4), (0.0, 0.0), (-33.0, -70.0), (89.99, 20.0)]

    def spots(n):
        return [(lat + rng.uniform(-0.004, 0.004), lon + rng.uniform(-0.01, 0.01)) for lat, lon in centres for _ in range(n)]

    places = [(i, "amenity", *spot) for i, spot in enumerate(spots(40))]
    kinds = [geocoding.ADDRESS_TYPE, "poi", None]
    points = [(i, *spot, f"street {i}", "city", None, rng.choice(kinds)) for i, spot in enumerate(spots(40))]
    points += [(1000 + p[0], *p[1:3], f"copy {p[0]}", *p[4:]) for p in points[::5]]
    found = geocoding.reverse_geocode_gazetteer(spark.createDataFrame(places, WORKLIST), spark.createDataFrame(points, POINTS), 0.2, most)
    assert {row.id: row.street for row in found.collect()} == {p[0]: _best(p, points, 0.2) for p in places}


def test_crowded_points_are_sent_to_few_cells(spark):
    spots = spark.range(20_000).select("id", (50 + F.rand(1) * 0.01).alias("lat"), (14 + F.rand(2) * 0.01).alias("lon"))
    places, points = spatial.in_shared_cells(spots, spots, 0.05, 2_000)
    assert places.count() == 20_000
    # Cells are about four times as wide as the reach here, so hardly any point is needed in all four around a corner.
    assert 20_000 <= points.count() < 60_000
    assert places.groupBy("cell").count().agg(F.max("count")).first()[0] <= 2_000


def test_only_rows_on_the_work_list_meet_the_results(spark, tmp_path):
    columns = [F.col(f.name) if f.name == "id" else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PROPERTIES.fields]
    some = {"dataset": F.lit("amenity"), "lat": F.when(F.col("id") % 2 == 0, 50).cast("decimal(10,7)"), "city": F.lit("Brod")}
    spark.range(10).select(columns).withColumns(some).write.parquet(f"{tmp_path}/properties")
    properties = spark.read.parquet(f"{tmp_path}/properties")
    results = spark.createDataFrame([], f"{WORKLIST}, found boolean, street string, city string, postcode string, match_type string")
    for write, condition in ((geocoding.apply_forward, "isnull(lat"), (geocoding.apply_reverse, "isnull(street")):
        written = write(properties, results, F.lit("2025-01-01").cast("timestamp_ntz"))
        left = written._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1]
        assert condition in left.split("Relation")[0]
        assert written.exceptAll(properties).isEmpty() and written.count() == properties.count()
