"""The nearest amenity of each kind against a nested loop, over the whole range of coordinates."""

import math
import random

from plotline.operators.nearest import nearest_amenities

SCHEMA = "id long, dataset string, building_use string, lat double, lon double"


def _distance(a, m):
    return 111.32 * math.hypot(m[3] - a[3], (m[4] - a[4]) * math.cos(math.radians(a[3])))


def test_equals_a_nested_loop_anywhere(spark):
    draw = random.Random(5)
    rows = [
        (n, draw.choice(["apartment", "amenity"]), draw.choice(["school", "post", None]), *at)
        for n in range(400)
        for at in [draw.choice([(draw.uniform(-90, 90), draw.uniform(-180, 180)), (50 + draw.random(), 14 + draw.random())])]
    ]
    found = {(r[0], r[1]): r[3] for r in nearest_amenities(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {
        (a[0], use): min(_distance(a, m) for m in rows if m[1:3] == ("amenity", use))
        for a in rows if a[1] == "apartment" for use in ("school", "post")
    }
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[k], expected[k], abs_tol=1e-6) for k in expected)


def test_ties_repeats_and_missing_values(spark):
    rows = [
        (1, "apartment", None, 50.0, 14.0), (1, "apartment", None, 50.0, 14.0), (2, "apartment", None, None, 14.0),
        (9, "amenity", "school", 50.5, 14.0), (8, "amenity", "school", 50.5, 14.0), (7, "amenity", "post", None, None),
        (6, "amenity", None, 50.0, 14.0),
    ]
    found = [tuple(r)[:3] for r in nearest_amenities(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert found == [(1, "school", 8)] * 2
    assert nearest_amenities(spark.createDataFrame(rows[:3], SCHEMA)).isEmpty()
