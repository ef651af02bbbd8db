"""Property test: the grid radius join finds exactly the nested loop's pairs.

Points, radii and salt sizes are random (made up for the test).
"""

import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from plotline.operators.spatial import radius_pairs_raw

SCHEMA = StructType([StructField("id", LongType()), StructField("lat", DecimalType(10, 7)), StructField("lon", DecimalType(10, 7))])

coordinate = st.tuples(
    st.integers(min_value=-900_000_000, max_value=900_000_000), st.integers(min_value=-1_700_000_000, max_value=1_700_000_000)
)


def cluster(center, spread):
    lat0, lon0 = center
    return st.lists(
        st.tuples(st.integers(-spread, spread), st.integers(-spread, spread)).map(lambda d: (lat0 + d[0], lon0 + d[1])),
        min_size=1,
        max_size=25,
    )


def rows(points, offset):
    return [(offset + i, Decimal(la) / 10_000_000, Decimal(lo) / 10_000_000) for i, (la, lo) in enumerate(points)]


def nested_loop(left, right, km, box):
    out, borderline = set(), set()
    for i, la, lo in left:
        for j, la2, lo2 in right:
            if box and not (abs(la2 - la) < Decimal("0.065") and abs(lo2 - lo) < Decimal("0.11")):
                continue
            dy = (float(la2) - float(la)) * 111.32
            dx = (float(lo2) - float(lo)) * 111.32 * math.cos(math.radians(float(la)))
            d = math.sqrt(dy * dy + dx * dx)
            if abs(d - km) < 1e-9:
                borderline.add((i, j))
            elif d <= km:
                out.add((i, j))
    return out, borderline


@settings(max_examples=16, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    center=coordinate,
    spread=st.sampled_from([1_000, 100_000, 1_000_000]),
    data=st.data(),
    km=st.sampled_from([0.2, 3.0, 7.0, 15.0]),
    box=st.booleans(),
    salt_rows=st.sampled_from([1, 4, 1_000_000]),
)
def test_grid_join_equals_nested_loop(spark, center, spread, data, km, box, salt_rows):
    left = rows(data.draw(cluster(center, spread)), 0)
    right = rows(data.draw(cluster(center, spread)), 1_000)
    pairs = radius_pairs_raw(
        spark.createDataFrame(left, SCHEMA),
        spark.createDataFrame(right, SCHEMA),
        ["id"],
        ["id"],
        km=km,
        box=(Decimal("0.065"), Decimal("0.11")) if box else None,
        salt_rows=salt_rows,
    ).collect()
    got = {(r.l_id, r.r_id) for r in pairs}
    assert len(got) == len(pairs)
    expected, borderline = nested_loop(left, right, km, box)
    assert got - borderline == expected
