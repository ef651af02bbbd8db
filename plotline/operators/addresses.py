"""Addresses that are written differently but mean the same, and buildings registered more than once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotline.functions.geo import KM_PER_DEGREE, planar_distance_km, sql_planar_distance
from plotline.functions.text import czech_key, sql_czech_key
from plotline.operators.geocoding import address_key, address_query, reverse_geocode_gazetteer
from plotline.operators.spatial import located_points

KEY = ["id", "dataset"]
#: Typing errors that an address may have.
EDITS = 2
#: Distance within which two rows of one address are one building.
SAME_BUILDING_KM = 0.2


# ---------------------------------------------------------------- misspelled addresses


def _pieces(length: Column) -> list[tuple[Column, Column]]:
    """Start (from 0) and length of the pieces that a text of this length is cut into, one more than there may be edits."""
    count = EDITS + 1
    starts = [F.floor(length * i / count).cast("int") for i in range(count + 1)]
    return [(start, end - start) for start, end in zip(starts, starts[1:])]


def _piece_keys(text: Column, length: Column, shift: Column) -> Column:
    """Keys of the parts of `text` where a text of `length` has its pieces, if they are shifted by so much."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    cut = [(i, start + shift, size) for i, (start, size) in enumerate(_pieces(length))]
    keys = [F.when(at >= 0, F.xxhash64(digits, length, F.lit(i), F.substring(text, at + 1, size))) for i, at, size in cut]
    return F.array_compact(F.array(*keys))


def tolerant_geocode(typed: DataFrame, points: DataFrame, key: str = "response_id") -> DataFrame:
    """The gazetteer point that each typed address means, even with up to two typing errors.

    `typed` has the key and the text `typed`. Case, soft accents and extra white space don't count as errors; digits must
    all be right. The fewest errors win, then the smallest rank, then the smallest place_id; without a match all is null.

    Two errors leave at least one of three pieces of an address as it is. So addresses are looked
    up by their digits and one piece, and only those found are compared as a whole.
    """
    address = address_key(address_query(F.col("street"), F.col("city"), F.col("postcode"))).alias("address")
    best = F.min(F.struct("rank", "place_id", "lat", "lon")).alias("best")
    known = points.select(address, "rank", "place_id", "lat", "lon").groupBy("address").agg(best)
    length = F.length("address").cast("int")
    index = known.select("address", "best", F.explode(_piece_keys(F.col("address"), length, F.lit(0))).alias("piece"))

    wanted = typed.select(address_key(F.col("typed")).alias("text")).where("text IS NOT NULL").distinct()
    around = [F.lit(d) for d in range(-EDITS, EDITS + 1)]
    size = F.length("text").cast("int")
    keys = F.flatten(F.array(*(_piece_keys(F.col("text"), size + more, shift) for more in around for shift in around)))
    looked_up = wanted.select("text", F.explode(F.array_distinct(keys)).alias("piece"))
    edits = F.levenshtein("text", "address", EDITS)
    found = (
        looked_up.join(index, "piece")
        .where(F.regexp_replace("text", "[^0-9]", "") == F.regexp_replace("address", "[^0-9]", ""))
        .withColumn("edits", edits)
        .where("edits >= 0")
        .groupBy("text")
        .agg(F.min(F.struct("edits", "best")).alias("found"))
    )
    return typed.join(found, address_key(F.col("typed")) == F.col("text"), "left").select(
        key, "typed", "found.edits", "found.best.place_id", "found.best.lat", "found.best.lon"
    )


# ---------------------------------------------------------------- stated address against position


def validate_addresses(properties: DataFrame, points: DataFrame, max_km: float = 0.1) -> DataFrame:
    """For each located property: the address at its position, how far its own address is, and a verdict.

    `geocode_address` is that of the best point within max_km, `address_km` the distance to the nearest point with the property's own
    address. The verdict is 'confirmed' up to max_km, 'elsewhere' beyond it and 'unknown' without such a point.
    """
    located = located_points(properties).select(*KEY, "lat", "lon", "street", "city", "postcode")
    there = reverse_geocode_gazetteer(located, points, max_km)
    there = there.select(*KEY, address_query(F.col("street"), F.col("city"), F.col("postcode")).alias("geocode_address"))

    own = address_key(address_query(F.col("street"), F.col("city"), F.col("postcode"))).alias("address")
    stated = located.where("street IS NOT NULL").select(*KEY, "lat", "lon", own)
    places = points.select(own, F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")).distinct()
    away = planar_distance_km(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon"))
    nearest = stated.join(places, "address").groupBy(*KEY).agg(F.min(away).alias("address_km"))
    verdict = F.when(F.col("address_km").isNull(), "unknown").when(F.col("address_km") <= max_km, "confirmed").otherwise("elsewhere")
    return there.join(nearest, KEY, "left").select(*KEY, "geocode_address", "address_km", verdict.alias("verdict"))


# ---------------------------------------------------------------- one building, several rows


def connected(edges: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """node and label, the smallest node that it is connected with, over edges (a, b).

    Every round takes the smallest label around a node and then that label's own label, so long chains need few rounds.
    """
    both = stage(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("label", "near").alias("low"), F.col("label").alias("was"))
        jump = labels.select(F.col("node").alias("low"), F.col("label").alias("next"))
        new = stage(lower.join(jump, "low").select("node", F.least("low", "next").alias("label"), "was"))
        if new.where("label <> was").isEmpty():
            return new.select("node", "label")
        labels = new.select("node", "label")


def _links(places: DataFrame, km: float) -> DataFrame:
    """Edges (a, b) that connect the places of each building; not every pair of linked places is listed."""
    # A place without position is linked with all of its address and postcode, so it serves as their hub.
    here, postcode = Window.partitionBy("street", "city"), Window.partitionBy("street", "city", "postcode")
    nowhere, any_code = F.col("lat").isNull(), F.col("postcode").isNull()

    def first(condition: Column, window: Window) -> Column:
        return F.min(F.when(condition, F.col("node"))).over(window)

    hubs = places.select(
        F.col("node").alias("a"),
        F.array(
            first(nowhere & any_code, here),
            F.when(~nowhere, first(nowhere, postcode)),
            # Places without postcode and those without position, but with one, are all linked with each other.
            F.when(~nowhere & any_code, first(nowhere & ~any_code, here)),
            F.when(nowhere & ~any_code, first(~nowhere & any_code, here)),
        ).alias("hubs"),
    )
    hubs = hubs.select("a", F.explode(F.array_compact("hubs")).alias("b")).where("a <> b")

    # Positions are compared with those in the same band of latitude and the next ones.
    band = F.floor(F.col("lat").cast("double") * KM_PER_DEGREE / km)
    left = places.where(~nowhere).withColumn("band", band).alias("l")
    right = places.where(~nowhere).withColumn("band", F.explode(F.array(band - 1, band, band + 1))).alias("r")
    same_code = F.coalesce(F.col("l.postcode") == F.col("r.postcode"), F.lit(True))

    def near(one: str, other: str) -> Column:
        """Whether a row of `one` that is smaller than one of `other` is in reach of it."""
        away = planar_distance_km(*(F.col(f"{side}.{c}") for side in (one, other) for c in ("lat", "lon")))
        return (F.col(f"{one}.node") < F.col(f"{other}.last")) & (away <= km)

    pairs = left.join(right, ["street", "city", "band"]).where(F.col("l.node") < F.col("r.node"))
    pairs = pairs.where(same_code & (near("l", "r") | near("r", "l")))
    return hubs.unionByName(pairs.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))


def duplicate_buildings(properties: DataFrame, stage: Callable[[DataFrame], DataFrame], km: float = SAME_BUILDING_KM) -> DataFrame:
    """For each property the building it belongs to: the smallest row, by dataset and id, of those connected with it.

    Rows are linked if street and city are the same but for case, soft accents and white space, postcodes don't differ, and
    positions are at most km apart; a missing postcode or position fits all. `stage` stores an intermediate table.
    """

    def packed(column: str) -> Column:
        return F.regexp_replace(column, r"[\s\p{Z}]+", "")

    row = F.struct("dataset", "id")
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    rows = properties.select(
        *KEY,
        row.alias("row"),
        czech_key(packed("street")).alias("street"),
        czech_key(packed("city")).alias("city"),
        packed("postcode").alias("postcode"),
        *(F.when(placed, F.col(c)).alias(c) for c in ("lat", "lon")),
    )
    place = ["street", "city", "postcode", "lat", "lon"]
    # Rows at the same place are one node, named after the smallest; so equal rows are never paired.
    places = stage(
        rows.where("street <> '' AND city <> ''").groupBy(*place).agg(F.min("row").alias("node"), F.max("row").alias("last"), F.count("*").alias("n"))
    )
    labels = connected(_links(places, km), stage)
    named = stage(places.join(labels, "node", "left").withColumn("building", F.coalesce("label", "node")))
    sizes = named.groupBy("building").agg(F.sum("n").alias("members"))
    named = named.join(sizes, "building").select(*(F.col(c).alias(f"p_{c}") for c in place), "building", "members")
    here = [F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in place]
    found = rows.join(named, here, "left")
    return found.select(
        *KEY,
        F.coalesce("building.dataset", "dataset").alias("building_dataset"),
        F.coalesce("building.id", "id").alias("building_id"),
        F.coalesce("members", F.lit(1)).alias("members"),
    )


# The same queries as plain SQL (DuckDB dialect), comparing each row with each other one.


def _sql_packed(x: str) -> str:
    return f"regexp_replace({x}, '[\\s\\p{{Z}}]+', '', 'g')"


_D = sql_planar_distance("a.lat", "a.lon", "b.lat", "b.lon")
DUPLICATE_BUILDINGS_SQL = f"""
WITH RECURSIVE r AS (
  SELECT id, dataset, dataset || lpad(CAST(id AS VARCHAR), 20, '0') AS k, {sql_czech_key(_sql_packed("street"))} AS s,
         {sql_czech_key(_sql_packed("city"))} AS c, {_sql_packed("postcode")} AS p, lat, lon FROM property_store),
e AS (SELECT a.k AS x, b.k AS y FROM r a JOIN r b ON a.k < b.k AND a.s = b.s AND a.c = b.c AND a.s <> '' AND a.c <> ''
      AND coalesce(a.p = b.p, true) AND coalesce({_D} <= {SAME_BUILDING_KM}, true)),
w(k, m) AS (SELECT k, k FROM r UNION SELECT o.k, w.m FROM w JOIN (SELECT x AS f, y AS k FROM e UNION ALL SELECT y, x FROM e) o ON o.f = w.k),
b AS (SELECT k, min(m) AS m FROM w GROUP BY k)
SELECT r.id, r.dataset, f.dataset AS building_dataset, f.id AS building_id, count(*) OVER (PARTITION BY b.m) AS members
FROM r JOIN b USING (k) JOIN r f ON f.k = b.m"""


def _sql_address(x: str = "") -> str:
    return f"array_to_string(list_filter([{x}street, {x}city, {x}postcode], lambda v: v IS NOT NULL), ', ')"


def sql_address_key(text: str) -> str:
    return sql_czech_key(f"trim(regexp_replace({text}, '[\\s\\p{{Z}}]+', ' ', 'g'))")


_AWAY = sql_planar_distance("s.lat", "s.lon", "p.lat", "p.lon")
VALIDATE_ADDRESSES_SQL = f"""
WITH s AS (SELECT * FROM property_store WHERE lat IS NOT NULL AND lon IS NOT NULL),
p AS (SELECT *, {_sql_address()} AS address FROM address_points),
n AS (SELECT s.id, s.dataset, min({_AWAY}) AS km FROM s JOIN p
      ON s.street IS NOT NULL AND {sql_address_key("p.address")} = {sql_address_key(_sql_address("s."))} GROUP BY ALL),
t AS (SELECT s.id, s.dataset, min_by(p.address, {{'a': coalesce(p.type <> 'regional.address', true), 'd': {_AWAY}, 'i': p.place_id}}) AS address
      FROM s JOIN p ON abs(s.lat - p.lat) < 0.002 AND {_AWAY} <= 0.1 GROUP BY ALL)
SELECT s.id, s.dataset, t.address AS geocode_address, n.km AS address_km,
       CASE WHEN n.km IS NULL THEN 'unknown' WHEN n.km <= 0.1 THEN 'confirmed' ELSE 'elsewhere' END AS verdict
FROM s LEFT JOIN n USING (id, dataset) LEFT JOIN t USING (id, dataset)"""
