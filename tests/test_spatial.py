"""The grid radius join against a brute-force nested loop, salted cells included.

All names, addresses, coordinates and geocoder answers here are made up for the tests.
"""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from plotline.operators import spatial

SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("dataset", StringType()),
        StructField("lat", DecimalType(10, 7)),
        StructField("lon", DecimalType(10, 7)),
    ]
)


def points(seed: int):
    # Made-up points: a dense cluster (one hot cell), a country-wide spread,
    # duplicates of one position, points on cell edges, and unlocated rows.
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        rows.append((i, "amenity", Decimal(f"{50.1 + rng.random() * 0.01:.7f}"), Decimal(f"{14.4 + rng.random() * 0.01:.7f}")))
    for i in range(300, 400):
        rows.append((i, "amenity", Decimal(f"{48.5 + rng.random() * 2.5:.7f}"), Decimal(f"{12.1 + rng.random() * 6.7:.7f}")))
    for i in range(400, 405):
        rows.append((i, "amenity", Decimal("50.1050000"), Decimal("14.4050000")))
    rows.append((405, "amenity", Decimal("49.4050000"), Decimal("14.3000000")))
    rows.append((406, "amenity", None, Decimal("14.3000000")))
    for i in range(1000, 1060):
        rows.append((i, "apartment", Decimal(f"{50.05 + rng.random() * 0.1:.7f}"), Decimal(f"{14.35 + rng.random() * 0.1:.7f}")))
    for i in range(1060, 1100):
        rows.append((i, "apartment", Decimal(f"{48.5 + rng.random() * 2.5:.7f}"), Decimal(f"{12.1 + rng.random() * 6.7:.7f}")))
    rows.append((1100, "apartment", Decimal("49.3422000"), Decimal("14.3000000")))
    rows.append((1101, "apartment", None, None))
    rows.append((405, "apartment", Decimal("49.4050000"), Decimal("14.3000000")))
    return rows


def brute_force(rows, km=7.0):
    out = {}
    for i, ds, la, lo in rows:
        if ds != "apartment" or la is None or lo is None:
            out[(i, ds)] = None
            continue
        n = 0
        for j, ds2, la2, lo2 in rows:
            if ds2 != "amenity" or la2 is None or lo2 is None:
                continue
            if abs(la2 - la) < Decimal("0.065") and abs(lo2 - lo) < Decimal("0.11"):
                dy = (float(la2) - float(la)) * 111.32
                dx = (float(lo2) - float(lo)) * 111.32 * math.cos(math.radians(float(la)))
                if math.sqrt(dy * dy + dx * dx) <= km:
                    n += 1
        out[(i, ds)] = n
    return out


@pytest.mark.parametrize("salt_rows", [1_000_000, 7, 1])
def test_count_equals_nested_loop(spark, salt_rows):
    rows = points(7)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.id, r.dataset): r.amenity_count for r in spatial.count_within_radius(df, salt_rows=salt_rows).collect()}
    assert got == brute_force(rows)


def test_pairs_keep_lonely_apartments(spark):
    rows = points(11)
    df = spark.createDataFrame(rows, SCHEMA)
    pairs = spatial.radius_pairs(df, salt_rows=5)
    expected = brute_force(rows)
    per_apartment = {r.apartment_id: r.n for r in pairs.groupBy("apartment_id").agg(F.count("amenity_id").alias("n")).collect()}
    located = {k[0]: v for k, v in expected.items() if k[1] == "apartment" and v is not None}
    assert per_apartment == located
    lonely = pairs.filter(F.col("amenity_id").isNull()).groupBy("apartment_id").count().collect()
    assert all(r["count"] == 1 for r in lonely)
    assert {r.apartment_id for r in lonely} == {k for k, v in located.items() if v == 0}


def test_edge_of_radius_due_north(spark):
    # 0.0628 degrees north is 6.991 km (in range); 0.0630 is 7.013 km (out).
    rows = [
        (1, "apartment", Decimal("49.0000000"), Decimal("15.0000000")),
        (2, "amenity", Decimal("49.0628000"), Decimal("15.0000000")),
        (3, "amenity", Decimal("49.0630000"), Decimal("15.0000000")),
    ]
    got = spatial.count_within_radius(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.id, r.dataset): r.amenity_count for r in got} == {(1, "apartment"): 1, (2, "amenity"): None, (3, "amenity"): None}


def test_points_sent_grow_more_slowly_than_pairs(spark):
    def sent(number: int) -> int:
        # Made-up positions, evenly spread over some 20 km.
        rng = random.Random(3)
        rows = [(i, "", Decimal(f"{50 + rng.random() * 0.2:.7f}"), Decimal(f"{14 + rng.random() * 0.3:.7f}")) for i in range(number)]
        df = spark.createDataFrame(rows, SCHEMA).withColumn("n", F.lit(1))
        blocks = spatial._in_cells(df, (0.063, 0.094), 64)
        found = spatial.points_by_block(blocks, df, 7.0, spatial.DEFAULT_BOX, 64, 8)
        return found.agg(F.sum(F.when(F.col("lat").isNotNull(), F.size("lat")))).first()[0]

    # Sixteen times as many points and places have 256 times as many pairs.
    assert sent(32_000) < 80 * sent(2_000)


def test_pairs_are_not_stored(spark):
    stored = []

    def stage(df):
        stored.extend(df.collect())
        return df

    pairs = spatial.radius_pairs(spark.createDataFrame(points(11), SCHEMA), stage=stage)
    lonely = {r.apartment_id for r in pairs.filter(F.col("amenity_id").isNull()).collect()}
    assert lonely and {r["id"] for r in stored} == lonely
