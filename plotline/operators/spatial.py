"""Distributed radius join and the neighbour counts built on it.

A pure distance condition would plan as a nested-loop join. Instead both sides
are placed on a grid of cells, and the join is an equi-join on the cell:

* a right point lands in exactly one cell;
* a left point lists every cell that its search window (the radius, narrowed
  by the optional bounding box) can reach, computed from its own latitude, so
  the join is exact at any latitude and no pair is found twice;
* the exact box and distance rule is the residual filter after the equi-join.

Points cluster (one district can hold a large share of all rows), so cells are
skewed. Per-cell row counts of both sides are aggregated first (one small row
per occupied cell); a cell holding more than `salt_rows` rows on a side is split
into salt buckets on that side, and the other side is replicated across them.
Each (left, right) pair then meets in exactly one (cell, left salt, right salt)
task, and no task holds more than about salt_rows x salt_rows candidate pairs.
Adaptive execution can split any remaining skewed partitions further.

Neighbour counts do not need the pairs. Apartments are gathered in blocks about as
wide as the radius, amenities in small cells, and the radius join runs over blocks
and cells. A cell that lies in range of a whole block adds its number of points.
All other cells in reach send their points to the block, packed in one row for each
cell, where one task counts them for all its apartments. Crowded blocks are divided,
and crowded cells with them: the smaller a block, the fewer cells are only partly in
range of it. So an apartment is shuffled once, and an amenity once for each of the few
blocks whose range ends near it.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from plotline.functions.geo import (
    BOX_DLAT,
    BOX_DLON,
    KM_PER_DEGREE,
    planar_distance_km_cos,
    sql_gps_parts,
    sql_planar_distance,
)
from plotline.functions.ranges import sums_in_range
from plotline.operators.cleaning import LATEST_IMPORT_ROWS_SQL
from plotline.session import ship_package

DEFAULT_KM = 7.0
DEFAULT_BOX = (Decimal(BOX_DLAT), Decimal(BOX_DLON))

# Rows per side of one cell task before that cell is split into salt buckets.
DEFAULT_SALT_ROWS = 50_000

# Slack, in degrees, added to a search window so that floating-point rounding
# can never drop a candidate; the exact rule decides afterwards.
_WINDOW_SLACK = 1e-7

# Slack, in km, by which two ways of computing a distance may differ.
_COUNT_SLACK = 1e-6

# Small cells along the radius, for counting. More cells leave fewer single points to compare.
COUNT_CELLS = 8

# Windows over more cells than this in longitude, as near a pole, look up the
# occupied cells instead of listing all of them.
_WIDE_CELLS = 64


def located_points(properties: DataFrame, dataset: str | None = None) -> DataFrame:
    """Properties with both coordinates, optionally of one dataset."""
    df = properties.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    if dataset is not None:
        df = df.filter(F.col("dataset") == dataset)
    return df


def _cell(value: Column, size: float) -> Column:
    return F.floor(value.cast("double") / F.lit(size)).cast("long")


def _is_fixed_point(df: DataFrame) -> bool:
    types = {f.name: f.dataType for f in df.schema.fields}
    return all(isinstance(types[c], DecimalType) and types[c].scale <= 7 for c in ("lat", "lon"))


def _e7(value: Column) -> Column:
    """A fixed-point coordinate as an exact integer count of 1e-7 degree."""
    return (value * F.lit(Decimal("10000000"))).cast("long")


def _e7_units(degrees: Decimal) -> int:
    return int(Decimal(degrees) * 10_000_000)


def _salt(keys: list[str], buckets: Column) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), buckets.cast("long")).cast("int")


def _coords(prefix: str, exact: bool) -> list[Column]:
    """lat and lon as doubles and, for an exact box test, as integers."""
    out = [F.col(c).cast("double").alias(f"{prefix}_{c}") for c in ("lat", "lon")]
    return out + [_e7(F.col(c)).alias(f"{prefix}_{c}7") for c in ("lat", "lon")] * exact


def _inside_box(box: tuple[Decimal, Decimal] | None, exact: bool) -> Column:
    """Whether the right point lies strictly inside the left point's box."""
    if box is None:
        return F.lit(True)
    suffix, sides = ("7", [_e7_units(b) for b in box]) if exact else ("", [float(b) for b in box])
    near = [F.abs(F.col(f"r_{c}{suffix}") - F.col(f"l_{c}{suffix}")) < F.lit(b) for c, b in zip(("lat", "lon"), sides)]
    return near[0] & near[1]


def radius_pairs_raw(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    km: float = DEFAULT_KM,
    box: tuple[Decimal, Decimal] | None = DEFAULT_BOX,
    cell_deg: tuple[float, float] | None = None,
    salt_rows: int = DEFAULT_SALT_ROWS,
    right_carry: tuple[str, ...] = (),
) -> DataFrame:
    """All (left, right) pairs with distance <= km, and strictly inside the box
    when one is given. Distances use the planar rule with the left point's
    latitude for the cosine.

    left and right carry their key columns plus `lat` and `lon` (decimal or
    double, non-null). The result has the left keys prefixed `l_`, the right keys
    prefixed `r_`, and `distance_km`. Columns named in right_carry come along
    from the right side, also prefixed `r_`.
    """
    deg_lat = km / KM_PER_DEGREE
    if cell_deg is None:
        cell_deg = (float(box[0]), float(box[1])) if box is not None else (deg_lat, deg_lat * 1.5)
    c_lat, c_lon = cell_deg

    l_cols = [F.col(k).alias(f"l_{k}") for k in left_keys]
    r_cols = [F.col(k).alias(f"r_{k}") for k in (*right_keys, *right_carry)]
    l_key_names = [f"l_{k}" for k in left_keys]
    r_key_names = [f"r_{k}" for k in right_keys]

    # Coordinates travel as doubles for the distance; when the box applies to
    # fixed-point input they also travel as exact integers of 1e-7 degree, so
    # the strict box test is exact without decimal arithmetic per candidate.
    exact = box is not None and _is_fixed_point(left) and _is_fixed_point(right)

    # Left side: the search window of each point, from its own latitude.
    lat_d = F.col("lat").cast("double")
    cos_lat = F.cos(F.radians(lat_d))
    w_lat = F.lit(deg_lat)
    w_lon = F.lit(km) / (F.lit(KM_PER_DEGREE) * F.greatest(F.abs(cos_lat), F.lit(1e-12)))
    if box is not None:
        w_lat = F.least(w_lat, F.lit(float(box[0])))
        w_lon = F.least(w_lon, F.lit(float(box[1])))
    lon_d = F.col("lon").cast("double")
    slack = F.lit(_WINDOW_SLACK)
    left_bands = left.select(
        *l_cols,
        *_coords("l", exact),
        cos_lat.alias("l_cos"),
        F.explode(F.sequence(_cell(lat_d - w_lat - slack, c_lat), _cell(lat_d + w_lat + slack, c_lat))).alias("cell_lat"),
        _cell(lon_d - w_lon - slack, c_lon).alias("_lon_lo"),
        _cell(lon_d + w_lon + slack, c_lon).alias("_lon_hi"),
    )
    right_cells = right.select(
        *r_cols,
        *_coords("r", exact),
        _cell(F.col("lat"), c_lat).alias("cell_lat"),
        _cell(F.col("lon"), c_lon).alias("cell_lon"),
    )
    wide = F.col("_lon_hi") - F.col("_lon_lo") > _WIDE_CELLS
    left_cells = left_bands.filter(~wide).select("*", F.explode(F.sequence("_lon_lo", "_lon_hi")).alias("cell_lon"))
    if box is None:
        occupied = right_cells.select("cell_lat", "cell_lon").distinct()
        reached = left_bands.filter(wide).join(occupied, "cell_lat").filter(F.col("cell_lon").between(F.col("_lon_lo"), F.col("_lon_hi")))
        left_cells = left_cells.unionByName(reached)
    left_cells = left_cells.drop("_lon_lo", "_lon_hi")

    # Per-cell load of both sides: one small row per occupied cell.
    cell = ["cell_lat", "cell_lon"]
    left_load = left_cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("n_left"))
    right_load = right_cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("n_right"))
    buckets = left_load.join(right_load, cell).select(
        *cell,
        F.ceil(F.col("n_left") / F.lit(salt_rows)).cast("int").alias("s_left"),
        F.ceil(F.col("n_right") / F.lit(salt_rows)).cast("int").alias("s_right"),
    )

    # Cells that hold no right point are dropped by this inner join.
    left_salted = (
        left_cells.join(buckets, cell)
        .withColumn("salt_left", _salt([*l_key_names, *cell], F.col("s_left")))
        .withColumn("salt_right", F.explode(F.sequence(F.lit(0), F.col("s_right") - 1)))
        .drop("s_left", "s_right")
    )
    right_salted = (
        right_cells.join(buckets, cell)
        .withColumn("salt_right", _salt(r_key_names, F.col("s_right")))
        .withColumn("salt_left", F.explode(F.sequence(F.lit(0), F.col("s_left") - 1)))
        .drop("s_left", "s_right")
    )

    cond = _inside_box(box, exact)
    distance = planar_distance_km_cos(F.col("l_lat"), F.col("l_lon"), F.col("l_cos"), F.col("r_lat"), F.col("r_lon"))
    return (
        left_salted.join(right_salted, [*cell, "salt_left", "salt_right"])
        .withColumn("distance_km", distance)
        .filter(cond & (F.col("distance_km") <= F.lit(km)))
        .select(*l_key_names, *r_key_names, *[f"r_{c}" for c in right_carry], "distance_km")
    )


def count_within_radius(
    properties: DataFrame,
    km: float = DEFAULT_KM,
    box: tuple[Decimal, Decimal] | None = DEFAULT_BOX,
    salt_rows: int = DEFAULT_SALT_ROWS,
    cells: int = COUNT_CELLS,
) -> DataFrame:
    """Amenities within km of each located apartment, for every property row.

    `cells` small cells of amenities lie along the radius. A block with more than
    `salt_rows` apartments is divided into smaller ones.

    0 for a located apartment with none in range; null for amenity rows and
    apartments missing a coordinate. Stored counts are ignored.
    """
    keys = ["id", "dataset"]
    apartments = located_points(properties, "apartment").select(*keys, "lat", "lon")
    amenities = located_points(properties, "amenity").groupBy("lat", "lon").agg(F.count("*").alias("n"))
    counted = sums_within_radius(apartments, amenities, keys, km, box, salt_rows, cells).withColumnRenamed("n", "amenity_count")
    located_apartment = (F.col("dataset") == "apartment") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    others = properties.filter(~F.coalesce(located_apartment, F.lit(False)))
    return counted.unionByName(others.select(*keys, F.lit(None).cast("bigint").alias("amenity_count")))


def _cell_bounds(points: DataFrame, count: Column) -> DataFrame:
    """One row per cell: its points' bounds and number, and the corner that stands for it."""
    bounds = points.groupBy("cell").agg(
        F.min("lat").cast("double").alias("south"),
        F.max("lat").cast("double").alias("north"),
        F.min("lon").cast("double").alias("west"),
        F.max("lon").cast("double").alias("east"),
        count.cast("bigint").alias("n"),
    )
    # Of its latitudes, the one nearest a pole gives the shortest distances, so no cell in range is missed.
    nearest_pole = F.when(F.abs("south") > F.abs("north"), F.col("south")).otherwise(F.col("north"))
    return bounds.withColumns({"lat": nearest_pole, "lon": F.col("west")})


def _gap(low: str, high: str) -> tuple[Column, Column]:
    """Smallest and largest difference of a coordinate between cells l and r."""
    least, most = F.col(f"r_{low}") - F.col(f"l_{high}"), F.col(f"r_{high}") - F.col(f"l_{low}")
    return F.greatest(least, -most, F.lit(0.0)), F.greatest(F.abs(least), F.abs(most))


def cell_distances() -> tuple[Column, Column]:
    """Bounds in km of the distance from any point of cell l to any point of cell r."""

    def distance(lat: Column, lon: Column, cosine: Column) -> Column:
        return F.hypot(lat * F.lit(KM_PER_DEGREE), lon * F.lit(KM_PER_DEGREE) * cosine)

    (near_lat, far_lat), (near_lon, far_lon) = _gap("south", "north"), _gap("west", "east")
    south, north = (F.abs(F.cos(F.radians(f"l_{side}"))) for side in ("south", "north"))
    across = (F.col("l_south") <= 0) & (F.col("l_north") >= 0)
    widest = F.when(across, F.lit(1.0)).otherwise(F.greatest(south, north))
    return distance(near_lat, near_lon, F.least(south, north)), distance(far_lat, far_lon, widest)


def _cell_ranges(km: float, box: tuple[Decimal, Decimal] | None) -> tuple[Column, Column]:
    """Whether all, and whether any, points of cell r can be in range of all points of cell l."""
    slack = 1e-9
    least, most = cell_distances()
    every, some = most <= F.lit(km - slack), least <= F.lit(km + slack)
    if box is not None:
        lat, lon = map(float, box)
        (near_lat, far_lat), (near_lon, far_lon) = _gap("south", "north"), _gap("west", "east")
        every = every & (far_lat < lat - slack) & (far_lon < lon - slack)
        some = some & (near_lat < lat + slack) & (near_lon < lon + slack)
    return every, some


def _in_cells(places: DataFrame, size: tuple[float, float], most: int) -> DataFrame:
    """Places with their `cell`; one of more than `most` places is halved, both ways, until few are left."""
    at = [_cell(F.col(c), s) for c, s in zip(("lat", "lon"), size)]
    placed = places.withColumns({"_y": at[0], "_x": at[1]})
    crowded = placed.groupBy("_y", "_x").agg(F.count("*").alias("_n")).where(F.col("_n") > most)
    crowded = crowded.select("_y", "_x", F.ceil(F.log2(F.col("_n") / most) / 2).cast("int").alias("_halved"))
    parts = F.pow(F.lit(2.0), F.coalesce("_halved", F.lit(0)))
    inner = [F.floor(F.col(c).cast("double") / F.lit(s) * parts).cast("long") for c, s in zip(("lat", "lon"), size)]
    cell = F.struct(F.coalesce("_halved", F.lit(0)).alias("halved"), inner[0].alias("y"), inner[1].alias("x"))
    return placed.join(F.broadcast(crowded), ["_y", "_x"], "left").withColumn("cell", cell).drop("_y", "_x", "_halved")


def points_by_block(
    blocks: DataFrame, points: DataFrame, km: float, box: tuple[Decimal, Decimal] | None, salt_rows: int, cells: int
) -> DataFrame:
    """What each block (`cell`) has to know of the points around it.

    One row holds `whole`, the sum of n over the cells in range of the whole block. The others hold the points of a cell
    that is partly in range, as arrays lat, lon and n.
    """
    block = _block_size(km)
    small = tuple(side / cells for side in block)
    # A cell may be as crowded as it would be in a block of salt_rows points, so it shrinks as the blocks do.
    points = _in_cells(points, small, max(1, salt_rows // cells**2))

    # Two points differ from the corners of their block and cell by up to a block's size.
    reach = km + 1.01 * KM_PER_DEGREE * math.hypot(*block)
    wide_box = None if box is None else tuple(Decimal(float(b) + 1.01 * s) for b, s in zip(box, block))
    carry = ("south", "north", "west", "east")
    left, right = _cell_bounds(blocks, F.count("*")), _cell_bounds(points, F.sum("n"))
    near = radius_pairs_raw(left, right, ["cell", *carry], ["cell", *carry], reach, wide_box, salt_rows=salt_rows, right_carry=("n",))
    every, some = _cell_ranges(km, box)
    near = near.filter(some).select(F.col("l_cell").alias("cell"), "r_cell", every.alias("whole"), "r_n")

    point = F.struct(*(F.col(c).cast("double").alias(c) for c in ("lat", "lon")), F.col("n").cast("bigint").alias("n"))
    packed = points.groupBy(F.col("cell").alias("r_cell")).agg(F.collect_list(point).alias("points"))
    packed = packed.select("r_cell", "points.lat", "points.lon", "points.n")
    partly = near.where("NOT whole").join(packed, "r_cell").select("cell", "lat", "lon", "n")
    whole = near.where("whole").groupBy("cell").agg(F.sum("r_n").alias("whole"))
    return partly.unionByName(whole, allowMissingColumns=True)


def in_shared_cells(places: DataFrame, points: DataFrame, km: float, most: int = DEFAULT_SALT_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both tables with a `cell`: a place comes once, a point once for each cell that may hold a place within km of it.

    Cells are far wider than km, so most points come once too. Where rows are dense, cells are halved, both ways, until
    about `most` rows are left in each or they are as small as km. Rows without a position are dropped.
    """
    width = max(km, DEFAULT_KM)
    size, deepest = _block_size(width), int(math.log2(width / km))
    lat, lon = (F.col(c).cast("double") for c in ("lat", "lon"))

    def row(value: Column, side: float, parts: int | Column = 1) -> Column:
        """The row or column of cells that a coordinate lies in, when each cell is cut into so many."""
        return F.floor(value / F.lit(side) * parts)

    # The densest part of a cell tells how often the cell is halved.
    at = [row(value, side, COUNT_CELLS).alias(name) for name, value, side in zip("yx", (lat, lon), size)]
    loads = places.select(*at, F.lit(1).alias("place")).unionByName(points.select(*at, F.lit(0).alias("place")))
    loads = loads.groupBy("y", "x").agg(F.count("*").alias("n"), F.max("place").alias("place"))
    halved = F.ceil(F.log2(F.max("n") * COUNT_CELLS**2 / most) / 2)
    sides = F.pow(F.lit(2.0), F.greatest(F.lit(0), F.least(halved, F.lit(deepest)))).cast("long")
    cells = loads.groupBy(*(F.floor(F.col(name) / COUNT_CELLS).alias(name) for name in "yx"))
    cells = F.broadcast(cells.agg(sides.alias("sides"), F.max("place").alias("place")).where("place = 1").drop("place"))

    placed = places.withColumns({"y": row(lat, size[0]), "x": row(lon, size[1])}).join(cells, ["y", "x"])
    inner = [row(value, side, F.col("sides")).alias(name) for name, value, side in zip("yx", (lat, lon), size)]
    placed = placed.withColumn("cell", F.struct("sides", *inner)).drop("y", "x", "sides")

    # The distance rule takes the cosine at the place, which may lie nearer to a pole than the point.
    up = km / KM_PER_DEGREE + _WINDOW_SLACK
    cosine = F.when(F.abs(lat) + up < 90, F.cos(F.radians(F.abs(lat) + up))).otherwise(0.0)
    across = F.lit(km / KM_PER_DEGREE) / F.greatest(cosine, F.lit(1e-12)) + _WINDOW_SLACK
    edges = {"y": (lat - up, lat + up, size[0]), "x": (lon - across, lon + across, size[1])}
    low, high = ({name: row(edge[i], edge[2]) for name, edge in edges.items()} for i in (0, 1))
    sent = points.withColumn("y", F.explode(F.sequence(low["y"], high["y"]))).join(cells, "y")
    sent = sent.where(F.col("x").between(low["x"], high["x"]))
    for name, (start, end, side) in edges.items():
        first, last = F.col(name) * F.col("sides"), (F.col(name) + 1) * F.col("sides") - 1
        inside = F.greatest(first, row(start, side, F.col("sides"))), F.least(last, row(end, side, F.col("sides")))
        sent = sent.withColumn(name, F.explode(F.sequence(*inside)))
    return placed, sent.withColumn("cell", F.struct("sides", "y", "x")).drop("y", "x", "sides")


def _block_size(km: float) -> tuple[float, float]:
    return km / KM_PER_DEGREE, 1.5 * km / KM_PER_DEGREE


def sums_within_radius(
    places: DataFrame,
    points: DataFrame,
    keys: list[str],
    km: float = DEFAULT_KM,
    box: tuple[Decimal, Decimal] | None = DEFAULT_BOX,
    salt_rows: int = DEFAULT_SALT_ROWS,
    cells: int = COUNT_CELLS,
) -> DataFrame:
    """The keys of every place and `n`, the sum of `n` over the points in its range.

    places hold the keys, lat and lon; points lat, lon and a whole number n. No coordinate is null.
    """
    exact = box is not None and _is_fixed_point(places) and _is_fixed_point(points)
    places = _in_cells(places, _block_size(km), salt_rows)
    others = points_by_block(places, points, km, box, salt_rows, cells)
    position = [F.col(c).cast("double").alias(c) for c in ("lat", "lon")]
    placed = places.select("cell", *keys, *position, F.cos(F.radians(F.col("lat").cast("double"))).alias("cosine"))
    sides = (math.inf, math.inf) if box is None else tuple(map(float, box))

    def count(here: pa.Table, there: pa.Table) -> pa.Table:
        lat, lon, cosine = (here[c].to_numpy() for c in ("lat", "lon", "cosine"))
        single = np.stack([pc.list_flatten(there[c]).to_numpy().astype(float) for c in ("lat", "lon", "n")])
        everywhere = pc.sum(there["whole"]).as_py() or 0
        return here.select(keys).append_column("n", pa.array(everywhere + sums_in_range(lat, lon, cosine, single, km, sides, exact)))

    ship_package(places.sparkSession)
    schema = StructType([*(placed.schema[key] for key in keys), StructField("n", LongType())])
    return placed.groupBy("cell").cogroup(others.groupBy("cell")).applyInArrow(count, schema)


def radius_pairs(
    properties: DataFrame,
    km: float = DEFAULT_KM,
    box: tuple[Decimal, Decimal] | None = DEFAULT_BOX,
    salt_rows: int = DEFAULT_SALT_ROWS,
    stage=None,
) -> DataFrame:
    """Every located apartment with each amenity in range and the distance;
    an apartment with none appears once with nulls.

    The pairs are never stored or shuffled, since there can be far more of them
    than properties. Neighbour counts tell which apartments have a pair, and only
    those without any are looked at again; `stage`, when given (a function taking
    and returning a DataFrame, such as TableStore.stage), materialises these few."""
    keys = ["id", "dataset"]
    apartments = located_points(properties, "apartment").select(*keys, "lat", "lon")
    amenities = located_points(properties, "amenity").select(*keys, "lat", "lon")
    pairs = radius_pairs_raw(apartments, amenities, keys, keys, km, box, salt_rows=salt_rows).select(
        F.col("l_id").alias("apartment_id"), F.col("r_id").alias("amenity_id"), "distance_km"
    )
    # Counted within a slightly shorter radius, so that rounding at its end is left to the pairs' own rule.
    weights = amenities.groupBy("lat", "lon").agg(F.count("*").alias("n"))
    counts = sums_within_radius(apartments, weights, ["id"], km - _COUNT_SLACK, box, salt_rows)
    rest = apartments.join(counts.where("n > 0"), "id", "left_anti")
    if stage is not None:
        rest = stage(rest)
    matched = radius_pairs_raw(rest, amenities, keys, keys, km, box, salt_rows=salt_rows).select(F.col("l_id").alias("apartment_id"))
    lonely = (
        rest.select(F.col("id").alias("apartment_id"))
        .join(matched, ["apartment_id"], "left_anti")
        .select(
            "apartment_id",
            F.lit(None).cast("bigint").alias("amenity_id"),
            F.lit(None).cast("double").alias("distance_km"),
        )
    )
    return pairs.unionByName(lonely)


def fill_count_where_missing(properties: DataFrame, counts: DataFrame) -> DataFrame:
    """Keep each stored count; where it is null, take the freshly computed one."""
    fresh = counts.select(F.col("id").alias("_c_id"), F.col("dataset").alias("_c_ds"), F.col("amenity_count").alias("_fresh"))
    return (
        properties.join(fresh, (F.col("id") == F.col("_c_id")) & (F.col("dataset") == F.col("_c_ds")), "left")
        .withColumn("amenity_count", F.coalesce("amenity_count", "_fresh"))
        .drop("_c_id", "_c_ds", "_fresh")
    )


def amenity_count_histogram(counts: DataFrame) -> DataFrame:
    """Number of located apartments holding each neighbour count."""
    return (
        counts.filter((F.col("dataset") == "apartment") & F.col("amenity_count").isNotNull())
        .groupBy("amenity_count")
        .agg(F.count(F.lit(1)).alias("apartments"))
    )


def smallest_n(df: DataFrame, by: str, n: int = 10) -> DataFrame:
    """The n rows with the smallest values of `by`, lowest first."""
    return df.orderBy(F.col(by).asc()).limit(n)


def stale_amenity_counts(properties: DataFrame, counts: DataFrame) -> DataFrame:
    """Stored counts that differ from a fresh computation (null-safe)."""
    fresh = counts.select(F.col("id").alias("_c_id"), F.col("dataset").alias("_c_ds"), F.col("amenity_count").alias("current_count"))
    return (
        properties.select("id", "dataset", F.col("amenity_count").alias("stored_count"))
        .join(fresh, (F.col("id") == F.col("_c_id")) & (F.col("dataset") == F.col("_c_ds")), "left")
        .filter(~F.col("stored_count").eqNullSafe(F.col("current_count")))
        .select("id", "dataset", "stored_count", "current_count")
    )


def stale_count_impact(before: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Per district, how a refresh changes the neighbour counts of apartments.

    before holds id, dataset and amenity_count; refreshed also the district. A
    count that only one side has is listed apart, as first or lost.
    """
    old = before.select("id", "dataset", F.col("amenity_count").alias("_before"))
    change = F.abs(F.col("amenity_count") - F.col("_before"))
    return (
        refreshed.filter(F.col("dataset") == "apartment")
        .select("id", "dataset", "district", "amenity_count")
        .join(old, ["id", "dataset"], "left")
        .groupBy("district")
        .agg(
            F.count("*").alias("apartments"),
            F.count(change).alias("compared"),
            F.count_if(change > 0).alias("changed"),
            F.coalesce(F.sum(change), F.lit(0)).alias("total_change"),
            F.max(change).alias("max_change"),
            F.count_if(F.col("_before").isNull() & F.col("amenity_count").isNotNull()).alias("first_counts"),
            F.count_if(F.col("_before").isNotNull() & F.col("amenity_count").isNull()).alias("lost_counts"),
        )
    )


def count_within_radius_points(points: DataFrame, km: float = DEFAULT_KM, salt_rows: int = DEFAULT_SALT_ROWS) -> DataFrame:
    """Neighbour counts over points given as doubles at full precision, with
    no bounding box: the in-memory variant over the current imports.

    points carry id, dataset, lat, lon (null when not located).
    """
    return count_within_radius(points, km, None, salt_rows)


# The same query as plain SQL (DuckDB dialect) over the raw tables, used to check results
# against an independent engine: a plain nested-loop formulation.

_SQL_DISTANCE = sql_planar_distance("a.lat", "a.lon", "m.lat", "m.lon")


def sql_neighbour_counts(points: str, box: bool) -> str:
    box_sql = (
        f" AND m.lat > a.lat - {BOX_DLAT} AND m.lat < a.lat + {BOX_DLAT} AND m.lon > a.lon - {BOX_DLON} AND m.lon < a.lon + {BOX_DLON}"
        if box
        else ""
    )
    return f"""
WITH pts AS ({points}),
a AS (SELECT id, dataset, lat, lon FROM pts WHERE dataset = 'apartment' AND lat IS NOT NULL AND lon IS NOT NULL),
m AS (SELECT id, lat, lon FROM pts WHERE dataset = 'amenity' AND lat IS NOT NULL AND lon IS NOT NULL),
c AS (SELECT a.id, a.dataset, count(*) AS n FROM a JOIN m ON TRUE{box_sql} WHERE {_SQL_DISTANCE} <= 7.0 GROUP BY ALL)
SELECT p.id, p.dataset,
  CASE WHEN p.dataset = 'apartment' AND p.lat IS NOT NULL AND p.lon IS NOT NULL THEN coalesce(c.n, 0) END AS amenity_count
FROM pts p LEFT JOIN c ON c.id = p.id AND c.dataset = p.dataset"""


COUNT_WITHIN_RADIUS_SQL = sql_neighbour_counts("SELECT id, dataset, lat, lon FROM property_store", box=True)

COUNT_WITHIN_RADIUS_FILL_MISSING_SQL = f"""
SELECT s.id, s.dataset, coalesce(s.amenity_count, c.amenity_count) AS amenity_count
FROM property_store s LEFT JOIN ({COUNT_WITHIN_RADIUS_SQL}) c ON c.id = s.id AND c.dataset = s.dataset"""

LOCATED_POINTS_SQL = "SELECT id, dataset, lat, lon FROM property_store WHERE lat IS NOT NULL AND lon IS NOT NULL"

RADIUS_PAIRS_SQL = f"""
WITH a AS (SELECT id, lat, lon FROM property_store WHERE dataset = 'apartment' AND lat IS NOT NULL AND lon IS NOT NULL),
m AS (SELECT id, lat, lon FROM property_store WHERE dataset = 'amenity' AND lat IS NOT NULL AND lon IS NOT NULL),
p AS (SELECT a.id AS apartment_id, m.id AS amenity_id, {_SQL_DISTANCE} AS distance_km
      FROM a JOIN m ON m.lat > a.lat - {BOX_DLAT} AND m.lat < a.lat + {BOX_DLAT}
        AND m.lon > a.lon - {BOX_DLON} AND m.lon < a.lon + {BOX_DLON}
      WHERE {_SQL_DISTANCE} <= 7.0)
SELECT * FROM p
UNION ALL
SELECT id, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE) FROM a WHERE id NOT IN (SELECT apartment_id FROM p)"""

AMENITY_COUNT_HISTOGRAM_SQL = f"""
SELECT amenity_count, count(*) AS apartments FROM ({COUNT_WITHIN_RADIUS_SQL})
WHERE dataset = 'apartment' AND amenity_count IS NOT NULL GROUP BY amenity_count"""

SMALLEST_AMENITY_COUNTS_SQL = f"SELECT * FROM ({AMENITY_COUNT_HISTOGRAM_SQL}) ORDER BY amenity_count LIMIT 10"

STALE_AMENITY_COUNTS_SQL = f"""
SELECT s.id, s.dataset, s.amenity_count AS stored_count, c.amenity_count AS current_count
FROM property_store s JOIN ({COUNT_WITHIN_RADIUS_SQL}) c ON c.id = s.id AND c.dataset = s.dataset
WHERE s.amenity_count IS DISTINCT FROM c.amenity_count"""


def _sql_import_points() -> str:
    lat, lon = sql_gps_parts("gps_text")
    return f"SELECT id, dataset, TRY_CAST({lat} AS DOUBLE) AS lat, TRY_CAST({lon} AS DOUBLE) AS lon FROM ({LATEST_IMPORT_ROWS_SQL})"


COUNT_WITHIN_RADIUS_IMPORTS_SQL = sql_neighbour_counts(_sql_import_points(), box=False)
