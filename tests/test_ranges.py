"""Sums and nearest points in dense places, against all distances. All coordinates are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plotline.functions.ranges import nearest_points, sums_in_range
from plotline.operators.nearest import nearest_amenities
from plotline.operators.spatial import count_within_radius


def draw(count: int, south: float, extent: float, seed: int):
    random = np.random.default_rng(seed)
    lat, lon = (np.round(start + random.random(count) * extent, 7) for start in (south, 14.0))
    return lat, lon, random


@pytest.mark.parametrize("south", [0.0, 50.0, -89.9])
@pytest.mark.parametrize("box", [(0.065, 0.11), (np.inf, np.inf)])
def test_equal_to_all_distances(south, box):
    lat, lon, _ = draw(150, south, 0.09, 1)
    y, x, random = draw(4000, south, 0.09, 2)
    weight, cosine = random.integers(-3, 4, len(y)).astype(float), np.cos(np.radians(lat))
    dy, dx = y - lat[:, None], x - lon[:, None]
    km = np.hypot(dy * 111.32, dx * 111.32 * cosine[:, None])
    hit = (km <= 7) & (np.rint(abs(dy) * 1e7) < box[0] * 1e7) & (np.rint(abs(dx) * 1e7) < box[1] * 1e7)
    assert (sums_in_range(lat, lon, cosine, np.stack([y, x, weight]), 7.0, box, True) == hit @ weight).all()
    ids, distances = nearest_points(lat, lon, cosine, np.stack([y, x]), np.arange(len(y)))
    assert (ids == km.argmin(axis=1)).all() and np.allclose(distances, km.min(axis=1))


@pytest.mark.parametrize("find", [count_within_radius, nearest_amenities])
def test_an_apartment_is_shuffled_once_or_twice_however_many_amenities_are_near(spark, find):
    apartments = spark.range(50).select("id", F.lit("apartment").alias("dataset"), (50 + F.rand(1) / 50).alias("lat"), (14 + F.rand(2) / 50).alias("lon"))
    amenities = spark.range(3000).select("id", F.lit("amenity").alias("dataset"), (50 + F.rand(3) / 50).alias("lat"), (14 + F.rand(4) / 50).alias("lon"))
    plan = find(apartments.unionByName(amenities).withColumn("building_use", F.lit("post")))._jdf.queryExecution().optimizedPlan()
    # Joins that hold apartments and amenities side by side would give a row for each pair.
    above = str(plan).split("FlatMapCoGroupsInArrow")
    assert len(above) == 2 and "Join" not in above[0]
