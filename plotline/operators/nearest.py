"""The nearest amenity of every kind for each apartment building, however far away.

Apartments and amenities are both gathered in cells, and the search goes from
continents down to streets. On each level a cell of apartments keeps, per kind of
amenity, only those cells that may hold the nearest one: cells whose nearest edge
is no further than the furthest edge of some other. Only their parts are looked at
on the next level. The amenities of the last few cells are sent to the cell of apartments,
where one task finds the nearest ones. So an apartment is shuffled once, and an
amenity once for each of the few cells that it may be nearest to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotline.functions.geo import sql_planar_distance
from plotline.functions.ranges import nearest_points
from plotline.operators.spatial import cell_distances, located_points
from plotline.session import ship_package

#: Cell sizes in degrees, from the whole map to about a street.
LEVELS = (4096.0, 64.0, 8.0, 2.0, 0.5, 0.125, 0.03125)
#: Slack in km, so that rounding never rules out the cell of the nearest point.
_SLACK = 1e-6
_FOUND = pa.schema({"apartment_id": pa.int64(), "building_use": pa.string(), "amenity_id": pa.int64(), "distance_km": pa.float64()})


def _cell(size: float) -> Column:
    """The cell of a point; the shift keeps the whole map in one cell of the largest size."""
    row, column = (F.floor((F.col(c).cast("double") + LEVELS[0] / 2) / size) for c in ("lat", "lon"))
    return F.struct(row.alias("y"), column.alias("x"))


def _bounds(points: DataFrame, *keys: str) -> DataFrame:
    """The occupied cells of the last level with the bounds of their points."""
    edges = (("south", F.min, "lat"), ("north", F.max, "lat"), ("west", F.min, "lon"), ("east", F.max, "lon"))
    return points.groupBy(*keys, _cell(LEVELS[-1]).alias("cell")).agg(*(pick(c).cast("double").alias(edge) for edge, pick, c in edges))


def _cells(bounds: DataFrame, level: int, side: str, *keys: str) -> DataFrame:
    """The occupied cells of a level with their parents and bounds, from those of the last level."""

    def above(size: float) -> Column:
        return F.struct(*(F.floor(F.col(f"cell.{c}") * (LEVELS[-1] / size)).alias(c) for c in "yx"))

    cell, parent = above(LEVELS[level]).alias(f"{side}_cell"), above(LEVELS[level - 1]).alias(f"{side}_parent")
    edges = (("south", F.min), ("north", F.max), ("west", F.min), ("east", F.max))
    return bounds.groupBy(*keys, cell, parent).agg(*(pick(edge).alias(f"{side}_{edge}") for edge, pick in edges))


def _nearest_in_cell(apartments: pa.Table, amenities: pa.Table) -> pa.Table:
    """One row for each apartment and use, with the nearest amenity of that use."""
    lat, lon, cosine = (apartments[c].to_numpy() for c in ("lat", "lon", "cosine"))
    parts = []
    for use in pc.unique(amenities["building_use"]) if len(apartments) else []:
        kind = amenities.filter(pc.equal(amenities["building_use"], use))
        points = np.stack([kind[c].to_numpy() for c in ("lat", "lon")])
        found, km = nearest_points(lat, lon, cosine, points, kind["amenity_id"].to_numpy())
        uses = pa.repeat(use.cast(pa.string()), len(found))
        parts.append(pa.table([apartments["apartment_id"], uses, pa.array(found), pa.array(km)], names=_FOUND.names))
    return pa.concat_tables(parts) if parts else _FOUND.empty_table()


def nearest_amenities(properties: DataFrame) -> DataFrame:
    """For each located apartment and each use that a located amenity has, the nearest such amenity.

    Returns apartment_id, building_use, amenity_id and distance_km; of equally
    near amenities the lowest id wins. Amenities without a use are left out, and
    repeated apartment rows each get their own rows.
    """
    apartments = located_points(properties, "apartment").select("id", "lat", "lon")
    amenities = located_points(properties, "amenity").where("building_use IS NOT NULL")
    amenities = amenities.groupBy("building_use", "lat", "lon").agg(F.min("id").alias("amenity_id"))

    near = None
    bounds = _bounds(apartments), _bounds(amenities, "building_use")
    for level in range(1, len(LEVELS)):
        left, right = _cells(bounds[0], level, "l"), _cells(bounds[1], level, "r", "building_use")
        if near is None:  # both sides are parts of the one cell that covers the map
            near = left.select("l_parent").distinct().join(right.select("building_use", "r_parent").distinct(), F.col("l_parent") == F.col("r_parent"))
        pairs = near.join(left, "l_parent").join(right, ["building_use", "r_parent"])
        least, most = cell_distances()
        best = F.min("most").over(Window.partitionBy("building_use", "l_cell"))
        pairs = pairs.select("building_use", "l_cell", "r_cell", least.alias("least"), most.alias("most"))
        pairs = pairs.withColumn("best", best).where(F.col("least") <= F.col("best") + _SLACK)
        near = pairs.select("building_use", F.col("l_cell").alias("l_parent"), F.col("r_cell").alias("r_parent"))

    position = [F.col(c).cast("double").alias(c) for c in ("lat", "lon")]
    cosine = F.cos(F.radians(F.col("lat").cast("double"))).alias("cosine")
    places = apartments.select(_cell(LEVELS[-1]).alias("cell"), F.col("id").alias("apartment_id"), *position, cosine)
    sent = near.join(amenities.withColumn("r_parent", _cell(LEVELS[-1])), ["building_use", "r_parent"])
    sent = sent.select(F.col("l_parent").alias("cell"), "building_use", "amenity_id", *position)
    ship_package(properties.sparkSession)
    return places.groupBy("cell").cogroup(sent.groupBy("cell")).applyInArrow(
        _nearest_in_cell, "apartment_id bigint, building_use string, amenity_id bigint, distance_km double"
    )


NEAREST_AMENITIES_SQL = f"""
WITH located AS (SELECT * FROM property_store WHERE lat IS NOT NULL AND lon IS NOT NULL),
a AS (SELECT *, row_number() OVER () AS place FROM located WHERE dataset = 'apartment'),
m AS (SELECT * FROM located WHERE dataset = 'amenity' AND building_use IS NOT NULL),
p AS (SELECT a.place, a.id, m.building_use,
             min({{'d': {sql_planar_distance("a.lat", "a.lon", "m.lat", "m.lon")}, 'id': m.id}}) AS found
      FROM a CROSS JOIN m GROUP BY ALL)
SELECT id AS apartment_id, building_use, found.id AS amenity_id, found.d AS distance_km FROM p"""
