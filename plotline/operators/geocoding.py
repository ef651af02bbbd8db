"""Filling missing coordinates and addresses by lookup instead of live calls.

A lookup is a join: forward (address to point) against a gazetteer of address
points or against stored geocoder answers; reverse (point to address) searches
the gazetteer cell by cell. Results are written back with explicit
presence flags, because null means three things here: a row not attempted, a
miss, and a hit whose field is empty.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType

from plotline import schemas
from plotline.functions.geo import parse_gps, planar_distance_km, sql_planar_distance
from plotline.functions.ranges import nearest_points
from plotline.functions.text import collapse_space, czech_key, join_present, sql_collapse_space, sql_czech_key
from plotline.operators.spatial import DEFAULT_SALT_ROWS, in_shared_cells
from plotline.session import ship_package

KEY = schemas.PROPERTY_KEY
ADDRESS_TYPE = "regional.address"

GEOCODER_ITEM = StructType(
    [
        StructField("name", StringType()),
        StructField("location", StringType()),
        StructField("zip", StringType()),
        StructField("type", StringType()),
        StructField("distance", DoubleType()),
        StructField("position", StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType())])),
    ]
)
GEOCODER_BODY = StructType([StructField("items", ArrayType(GEOCODER_ITEM))])


def _now(now: dt.datetime | Column) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")


def in_forward_worklist() -> Column:
    """Rows without coordinates that have a street or a city."""
    return F.col("lat").isNull() & (F.col("street").isNotNull() | F.col("city").isNotNull())


def in_reverse_worklist() -> Column:
    """Rows with coordinates but without a street."""
    return F.col("lat").isNotNull() & F.col("street").isNull()


def address_query(street: Column, city: Column, postcode: Column) -> Column:
    """The lookup text: street, city and postcode joined by ', ', skipping nulls."""
    return join_present(", ", street, city, postcode)


def _limited(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.orderBy("id", "dataset").limit(limit)


def forward_worklist(properties: DataFrame, limit: int | None = None) -> DataFrame:
    """Properties to locate by address, with the lookup text. With a limit,
    the first rows by key."""
    rows = properties.filter(in_forward_worklist()).select(
        *KEY, "street", "city", "postcode", address_query(F.col("street"), F.col("city"), F.col("postcode")).alias("query")
    )
    return _limited(rows, limit)


def reverse_worklist(properties: DataFrame, limit: int | None = None) -> DataFrame:
    """Properties to address by position. With a limit, the first by key."""
    return _limited(properties.filter(in_reverse_worklist()).select(*KEY, "lat", "lon"), limit)


# ---------------------------------------------------------------- responses


def read_responses(responses: DataFrame) -> DataFrame:
    """Parse each stored answer: `items` (null when the answer is unusable) and
    `outcome`: 'hit', 'empty' or 'failed'."""
    parsed = F.from_json(F.col("body"), GEOCODER_BODY)
    valid = F.try_parse_json(F.col("body")).isNotNull()
    usable = (F.col("status") == 200) & F.col("body").isNotNull() & valid
    items = F.when(usable, parsed.getField("items"))
    return responses.withColumn("items", items).withColumn(
        "outcome",
        F.when(F.col("items").isNull(), F.lit("failed"))
        .when(F.size("items") == 0, F.lit("empty"))
        .otherwise(F.lit("hit")),
    )


def pick_candidate(items: Column, method: Column) -> Column:
    """Forward: the first item. Reverse: the first address item, else the first."""
    first = F.get(items, 0)
    first_address = F.get(F.filter(items, lambda x: x.getField("type") == F.lit(ADDRESS_TYPE)), 0)
    return F.when(method == "reverse", F.coalesce(first_address, first)).otherwise(first)


def _chosen_candidates(responses: DataFrame) -> DataFrame:
    read = read_responses(responses)
    chosen = pick_candidate(F.col("items"), F.col("method"))
    return read.select(
        "response_id",
        "property_id",
        "dataset",
        "method",
        "requested_at",
        "outcome",
        chosen.getField("name").alias("street"),
        chosen.getField("location").alias("city"),
        chosen.getField("zip").alias("postcode"),
        chosen.getField("type").alias("match_type"),
        chosen.getField("position").getField("lat").alias("lat"),
        chosen.getField("position").getField("lon").alias("lon"),
    )


def parse_geocode_responses(responses: DataFrame) -> DataFrame:
    """The chosen candidate of each answer, or nulls when there is none."""
    return _chosen_candidates(responses).drop("requested_at", "outcome")


def geocode_accuracy(properties: DataFrame, responses: DataFrame) -> DataFrame:
    """Per district and match type, how far forward answers lie from positions the source gives.

    Each property counts once, with its latest answer that has coordinates.
    The median and the 90th percentile are errors that occur, not interpolated.
    """
    lat, lon = parse_gps("gps_text")
    known = properties.select("id", "dataset", "district", lat.alias("lat"), lon.alias("lon")).filter(F.col("lat").isNotNull())
    answers = (
        _chosen_candidates(responses)
        .filter((F.col("method") == "forward") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(F.col("property_id").alias("id"), "dataset")
        .agg(F.max_by(F.struct("lat", "lon", "match_type"), F.struct("requested_at", "response_id")).alias("answer"))
    )
    error = planar_distance_km(F.col("lat"), F.col("lon"), F.col("answer.lat"), F.col("answer.lon"))
    group = ["district", "match_type"]
    # Errors are ranked within narrow ranges, so no task sorts a whole group. Equal errors are one row.
    errors = (
        known.join(answers, ["id", "dataset"])
        .select("district", "answer.match_type", error.alias("km"))
        .groupBy(*group, F.floor(F.log(F.col("km") + 1e-6) * 200).alias("range"), "km")
        .agg(F.count("*").alias("n"))
    )
    ranges = errors.groupBy(*group, "range").agg(F.sum("n").alias("n"), F.max("km").alias("most"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        *[F.col(c).alias(f"_{c}") for c in (*group, "range")],
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("properties"),
        F.max("most").over(whole).alias("max_km"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*group, "range")]
    up_to = Window.partitionBy(*group, "range").orderBy("km").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = errors.join(ranges, same[0] & same[1] & same[2]).withColumn("rank", F.col("before") + F.sum("n").over(up_to))

    def smallest(percent: int) -> Column:
        return F.min(F.when(F.col("rank") * 100 >= F.col("properties") * percent, F.col("km")))

    return ranked.groupBy(*group).agg(
        F.max("properties").alias("properties"),
        smallest(50).alias("median_km"),
        smallest(90).alias("p90_km"),
        F.max("max_km").alias("max_km"),
    )


def explode_geocode_candidates(responses: DataFrame) -> DataFrame:
    """One row per candidate of every readable answer, in the service's order."""
    read = read_responses(responses).filter(F.col("items").isNotNull())
    return read.select("response_id", F.posexplode("items").alias("position", "item")).select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        F.col("item.name").alias("name"),
        F.col("item.location").alias("location"),
        F.col("item.zip").alias("zip"),
        F.col("item.type").alias("type"),
        F.col("item.distance").alias("distance"),
        F.col("item.position.lat").alias("lat"),
        F.col("item.position.lon").alias("lon"),
    )


def geocode_attempt_summary(responses: DataFrame) -> DataFrame:
    """Per method: answers, distinct properties asked about, hits, empty
    answers and failures."""
    read = read_responses(responses)
    return read.groupBy("method").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("property_id", "dataset").alias("properties"),
        F.count_if(F.col("outcome") == "hit").alias("hits"),
        F.count_if(F.col("outcome") == "empty").alias("empty"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )


def latest_response_results(responses: DataFrame, method: str) -> DataFrame:
    """Lookup results from the latest stored answer per property for a method
    (latest by requested_at, then response_id). `found` is false for a failed
    or empty answer. Partial aggregation keeps a property asked many times
    from concentrating in one task."""
    chosen = _chosen_candidates(responses.filter(F.col("method") == method))
    latest = chosen.groupBy(F.col("property_id").alias("id"), "dataset").agg(
        F.max_by(
            F.struct(
                (F.col("outcome") == "hit").alias("found"),
                "lat",
                "lon",
                "street",
                "city",
                "postcode",
                "match_type",
            ),
            F.struct("requested_at", "response_id"),
        ).alias("r")
    )
    return latest.select(*KEY, "r.*")


def geocode_backlog(properties: DataFrame, responses: DataFrame) -> DataFrame:
    """Rows still eligible for a lookup, per method, with their history of
    stored answers: attempts, failures, empty answers, hits, and the outcome
    and time of the latest one. Failed rows stay eligible, so this shows which
    rows keep coming back. Answers are aggregated per (property, method) with
    partial aggregation before they meet the eligible rows."""
    eligible = (
        properties.filter(in_forward_worklist())
        .select(*KEY, F.lit("forward").alias("method"))
        .unionByName(properties.filter(in_reverse_worklist()).select(*KEY, F.lit("reverse").alias("method")))
    )
    history = (
        read_responses(responses)
        .groupBy(F.col("property_id").alias("id"), "dataset", "method")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("outcome") == "failed").alias("failures"),
            F.count_if(F.col("outcome") == "empty").alias("empties"),
            F.count_if(F.col("outcome") == "hit").alias("hits"),
            F.max_by(F.struct("outcome", "requested_at"), F.struct("requested_at", "response_id")).alias("last"),
        )
    )
    return eligible.join(history, [*KEY, "method"], "left").select(
        *KEY,
        "method",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("attempts", "failures", "empties", "hits")],
        F.col("last.outcome").alias("last_outcome"),
        F.col("last.requested_at").alias("last_requested_at"),
    )


# ---------------------------------------------------------------- gazetteer


def address_key(text: Column) -> Column:
    """Comparison key of an address text: white space collapsed, then folded
    for Czech case- and accent-insensitive equality."""
    return czech_key(collapse_space(text))


def forward_geocode_gazetteer(worklist: DataFrame, points: DataFrame) -> DataFrame:
    """The best gazetteer point per worklist address: same folded text, then
    the smallest rank, then the smallest place_id. Nulls when none matches.

    The gazetteer is first reduced to its best point per address key (partial
    aggregation), so the join meets at most one point per key.
    """
    best = (
        points.withColumn("_k", address_key(address_query(F.col("street"), F.col("city"), F.col("postcode"))))
        .groupBy("_k")
        .agg(
            F.min_by(
                F.struct("lat", "lon", "street", "city", "postcode", F.col("type").alias("match_type")),
                F.struct("rank", "place_id"),
            ).alias("p")
        )
    )
    return (
        worklist.withColumn("_k", address_key(F.col("query")))
        .join(best, "_k", "left")
        .select(
            *KEY,
            F.col("p.lat").alias("lat"),
            F.col("p.lon").alias("lon"),
            F.col("p.street").alias("street"),
            F.col("p.city").alias("city"),
            F.col("p.postcode").alias("postcode"),
            F.col("p.match_type").alias("match_type"),
        )
    )


def _best_in_cell(places: pa.Table, points: pa.Table, max_km: float) -> pa.Table:
    """The best point within max_km of each place that has one, and the place's key."""
    points = points.take(pc.sort_indices(points, sort_keys=[("place_id", "ascending")], null_placement="at_start"))
    at = np.stack([points[c].to_numpy() for c in ("lat", "lon")])
    other = pc.fill_null(pc.not_equal(points["type"], ADDRESS_TYPE), True).to_numpy()
    left = np.arange(len(places))
    found = [(left[:0], left[:0], np.zeros(0))]
    for kind in (~other, other):
        rows = np.flatnonzero(kind)
        if len(rows) and len(left):
            best, km = nearest_points(*(places[c].to_numpy()[left] for c in ("lat", "lon", "cosine")), at[:, rows], rows)
            near = km <= max_km
            found.append((left[near], best[near], km[near]))
            left = left[~near]
    place, point, km = map(np.concatenate, zip(*found))
    chosen = points.select(["place_id", "street", "city", "postcode", "type"]).take(point)
    columns = [*places.select(KEY).take(place).columns, *chosen.columns, pa.array(other[point]), pa.array(km)]
    return pa.table(columns, names=[*KEY, *chosen.column_names, "other", "km"])


def reverse_geocode_gazetteer(
    worklist: DataFrame,
    points: DataFrame,
    max_km: float = 0.2,
    salt_rows: int = DEFAULT_SALT_ROWS,
) -> DataFrame:
    """The best gazetteer point within max_km of each worklist position:
    address points first, then the nearest, then the smallest place_id.

    Positions and points are gathered in cells of about `salt_rows` rows at most, and one task
    searches a cell, so the pairs within max_km are never listed."""
    position = [F.col(c).cast("double").alias(c) for c in ("lat", "lon")]
    places = worklist.select(*KEY, *position, F.cos(F.radians(F.col("lat").cast("double"))).alias("cosine"))
    known = points.select("place_id", *position, "street", "city", "postcode", "type").where("lat IS NOT NULL AND lon IS NOT NULL")
    placed, sent = in_shared_cells(places, known, max_km, salt_rows)
    point = [known.schema[c] for c in ("place_id", "street", "city", "postcode", "type")]
    schema = StructType([*(places.schema[key] for key in KEY), *point, StructField("other", BooleanType()), StructField("km", DoubleType())])
    ship_package(worklist.sparkSession)
    found = placed.groupBy("cell").cogroup(sent.groupBy("cell")).applyInArrow(lambda here, there: _best_in_cell(here, there, max_km), schema)
    # A property may be listed more than once.
    best = found.groupBy(*KEY).agg(
        F.min_by(F.struct("street", "city", "postcode", F.col("type").alias("match_type")), F.struct("other", "km", "place_id")).alias("p")
    )
    return worklist.select(*KEY).join(best, KEY, "left").select(
        *KEY,
        F.col("p.street").alias("street"),
        F.col("p.city").alias("city"),
        F.col("p.postcode").alias("postcode"),
        F.col("p.match_type").alias("match_type"),
        F.col("p").isNotNull().alias("found"),
    )


# ---------------------------------------------------------------- write-back


def _changed(pairs: list[tuple[Column, Column]]) -> Column:
    out = F.lit(False)
    for new, old in pairs:
        out = out | ~new.eqNullSafe(old)
    return out


def apply_forward(properties: DataFrame, results: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """Write forward results into forward-worklist rows that have a result row.

    Coordinates become the result's rounded to seven decimals (null on a miss);
    street, city and postcode take the result's where not null; the match type
    is the result's; the method becomes 'forward', also on a miss; updated_at
    moves to now if a value changed. results: id, dataset, found, lat, lon,
    street, city, postcode, match_type.
    """
    now_c = _now(now)
    # A position that no coordinate can hold counts as a miss.
    lat, lon = (F.col(c).try_cast("decimal(10,7)") for c in ("lat", "lon"))
    fits = (lat.isNotNull() | F.col("lat").isNull()) & (lon.isNotNull() | F.col("lon").isNull())
    r = results.select(
        *KEY,
        F.lit(True).alias("_attempted"),
        (F.col("found") & fits).alias("_found"),
        lat.alias("_lat"),
        lon.alias("_lon"),
        F.col("street").alias("_street"),
        F.col("city").alias("_city"),
        F.col("postcode").alias("_postcode"),
        F.col("match_type").alias("_match"),
    )
    # Only rows on the work list can change, so the others need not be shuffled to meet the results.
    j = properties.where(in_forward_worklist()).join(r, KEY, "left")
    go = F.col("_attempted").isNotNull()
    new = {
        "lat": F.when(go, F.when(F.col("_found"), F.col("_lat"))).otherwise(F.col("lat")),
        "lon": F.when(go, F.when(F.col("_found"), F.col("_lon"))).otherwise(F.col("lon")),
        "street": F.when(go, F.coalesce(F.when(F.col("_found"), F.col("_street")), "street")).otherwise(F.col("street")),
        "city": F.when(go, F.coalesce(F.when(F.col("_found"), F.col("_city")), "city")).otherwise(F.col("city")),
        "postcode": F.when(go, F.coalesce(F.when(F.col("_found"), F.col("_postcode")), "postcode")).otherwise(F.col("postcode")),
        "geocode_match": F.when(go, F.when(F.col("_found"), F.col("_match"))).otherwise(F.col("geocode_match")),
        "geocode_method": F.when(go, F.lit("forward")).otherwise(F.col("geocode_method")),
    }
    changed = _changed([(v, F.col(k)) for k, v in new.items()])
    written = j.withColumns({**new, "updated_at": F.when(go & changed, now_c).otherwise(F.col("updated_at"))})
    return written.select(properties.columns).unionByName(properties.where(~in_forward_worklist()))


def apply_reverse(
    properties: DataFrame,
    results: DataFrame,
    now: dt.datetime | Column,
    keep_on_miss: bool = True,
) -> DataFrame:
    """Write reverse results into reverse-worklist rows that have a result row.

    With a chosen point, street, city, postcode and match type become the
    point's, even null. On a miss the match type becomes null, and the address
    stays (keep_on_miss) or becomes null. The method becomes 'reverse';
    coordinates never change; updated_at moves to now if a value changed.
    """
    now_c = _now(now)
    r = results.select(
        *KEY,
        F.lit(True).alias("_attempted"),
        F.col("found").alias("_found"),
        F.col("street").alias("_street"),
        F.col("city").alias("_city"),
        F.col("postcode").alias("_postcode"),
        F.col("match_type").alias("_match"),
    )
    # Only rows on the work list can change, so the others need not be shuffled to meet the results.
    j = properties.where(in_reverse_worklist()).join(r, KEY, "left")
    go = F.col("_attempted").isNotNull()
    found = F.col("_found")

    def addr(c: str) -> Column:
        miss = F.col(c) if keep_on_miss else F.lit(None).cast("string")
        return F.when(go, F.when(found, F.col(f"_{c}")).otherwise(miss)).otherwise(F.col(c))

    new = {
        "street": addr("street"),
        "city": addr("city"),
        "postcode": addr("postcode"),
        "geocode_match": F.when(go, F.when(found, F.col("_match"))).otherwise(F.col("geocode_match")),
        "geocode_method": F.when(go, F.lit("reverse")).otherwise(F.col("geocode_method")),
    }
    changed = _changed([(v, F.col(k)) for k, v in new.items()])
    written = j.withColumns({**new, "updated_at": F.when(go & changed, now_c).otherwise(F.col("updated_at"))})
    return written.select(properties.columns).unionByName(properties.where(~in_reverse_worklist()))


def forward_results_from_gazetteer(properties: DataFrame, points: DataFrame) -> DataFrame:
    """Forward results for every forward-worklist row, from the gazetteer."""
    found = forward_geocode_gazetteer(forward_worklist(properties), points)
    return found.withColumn("found", F.col("lat").isNotNull() | F.col("match_type").isNotNull())


def enrich_from_gazetteer(
    properties: DataFrame,
    points: DataFrame,
    now: dt.datetime | Column,
    keep_on_miss: bool = True,
    max_km: float = 0.2,
    checkpoint=None,
) -> DataFrame:
    """Forward pass, then a reverse pass over its result. `checkpoint`, when
    given, materialises the forward result (cutting lineage) before the
    reverse pass reads it twice."""
    forward = apply_forward(properties, forward_results_from_gazetteer(properties, points), now)
    if checkpoint is not None:
        forward = checkpoint(forward)
    reverse = reverse_geocode_gazetteer(reverse_worklist(forward), points, max_km)
    return apply_reverse(forward, reverse, now, keep_on_miss)


def enrich_from_responses(
    properties: DataFrame,
    responses: DataFrame,
    now: dt.datetime | Column,
    keep_on_miss: bool = True,
    checkpoint=None,
) -> DataFrame:
    """As enrich_from_gazetteer, with each property's latest stored answer per
    method as its result. Rows with no answer of a method are not attempted."""
    forward = apply_forward(properties, latest_response_results(responses, "forward"), now)
    if checkpoint is not None:
        forward = checkpoint(forward)
    return apply_reverse(forward, latest_response_results(responses, "reverse"), now, keep_on_miss)


# The same queries as plain SQL (DuckDB dialect), at the default run time, used
# to check results against an independent engine.

_NOW_SQL = f"TIMESTAMP '{schemas.DEFAULT_RUN_TIME}'"
_FORWARD_WORK = "lat IS NULL AND (street IS NOT NULL OR city IS NOT NULL)"
_REVERSE_WORK = "lat IS NOT NULL AND street IS NULL"


def sql_forward_worklist(store: str) -> str:
    return (
        "SELECT id, dataset, street, city, postcode, concat_ws(', ', street, city, postcode) AS query "
        f"FROM ({store}) WHERE {_FORWARD_WORK}"
    )


def sql_reverse_worklist(store: str) -> str:
    return f"SELECT id, dataset, lat, lon FROM ({store}) WHERE {_REVERSE_WORK}"


FORWARD_WORKLIST_SQL = sql_forward_worklist("SELECT * FROM property_store")
REVERSE_WORKLIST_SQL = sql_reverse_worklist("SELECT * FROM property_store")

_SQL_ITEMS = f"""
SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
  THEN json_extract(body, '$.items[*]') END AS items FROM geocode_responses"""

_SQL_CHOSEN = f"""
SELECT *, CASE WHEN method = 'reverse'
  THEN coalesce(list_filter(items, lambda x: json_extract_string(x, '$.type') = '{ADDRESS_TYPE}')[1], items[1])
  ELSE items[1] END AS item,
  CASE WHEN items IS NULL THEN 'failed' WHEN len(items) = 0 THEN 'empty' ELSE 'hit' END AS outcome
FROM ({_SQL_ITEMS})"""

_SQL_ITEM_FIELDS = """json_extract_string(item, '$.name') AS street, json_extract_string(item, '$.location') AS city,
  json_extract_string(item, '$.zip') AS postcode, json_extract_string(item, '$.type') AS match_type,
  CAST(json_extract(item, '$.position.lat') AS DOUBLE) AS lat, CAST(json_extract(item, '$.position.lon') AS DOUBLE) AS lon"""

PARSE_GEOCODE_RESPONSES_SQL = f"SELECT response_id, property_id, dataset, method, {_SQL_ITEM_FIELDS} FROM ({_SQL_CHOSEN})"

EXPLODE_GEOCODE_CANDIDATES_SQL = f"""
SELECT response_id, CAST(position AS INT) AS position, json_extract_string(item, '$.name') AS name,
  json_extract_string(item, '$.location') AS location, json_extract_string(item, '$.zip') AS zip,
  json_extract_string(item, '$.type') AS type, CAST(json_extract(item, '$.distance') AS DOUBLE) AS distance,
  CAST(json_extract(item, '$.position.lat') AS DOUBLE) AS lat, CAST(json_extract(item, '$.position.lon') AS DOUBLE) AS lon
FROM (SELECT response_id, unnest(range(len(items))) AS position, unnest(items) AS item FROM ({_SQL_ITEMS}) WHERE items IS NOT NULL)"""

GEOCODE_ATTEMPT_SUMMARY_SQL = f"""
SELECT method, count(*) AS responses, count(DISTINCT (property_id, dataset)) AS properties,
  count(*) FILTER (WHERE outcome = 'hit') AS hits, count(*) FILTER (WHERE outcome = 'empty') AS empty,
  count(*) FILTER (WHERE outcome = 'failed') AS failed
FROM ({_SQL_CHOSEN}) GROUP BY method"""


def _sql_address_key(x: str) -> str:
    return sql_czech_key(sql_collapse_space(x))


def sql_forward_results(store: str) -> str:
    """Forward results per forward-worklist row of `store`, from the gazetteer."""
    return f"""
WITH w AS ({sql_forward_worklist(store)}),
p AS (SELECT *, {_sql_address_key("concat_ws(', ', street, city, postcode)")} AS k FROM address_points),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY rank, place_id) AS rn FROM p) WHERE rn = 1)
SELECT w.id, w.dataset, b.lat, b.lon, b.street, b.city, b.postcode, b.type AS match_type, b.lat IS NOT NULL AS found
FROM w LEFT JOIN best b ON b.k = {_sql_address_key("w.query")}"""


def sql_reverse_results(store: str, max_km: float = 0.2) -> str:
    """Reverse results per reverse-worklist row of `store`, from the gazetteer."""
    window = max_km / 111.32 * 1.01
    distance = sql_planar_distance("w.lat", "w.lon", "p.lat", "p.lon")
    return f"""
WITH w AS ({sql_reverse_worklist(store)}),
c AS (SELECT w.id, w.dataset, p.street, p.city, p.postcode, p.type, p.place_id, {distance} AS d
      FROM w JOIN address_points p ON p.lat BETWEEN CAST(w.lat AS DOUBLE) - {window} AND CAST(w.lat AS DOUBLE) + {window}
      WHERE {distance} <= {max_km}),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, dataset
           ORDER BY coalesce(type <> '{ADDRESS_TYPE}', TRUE), d, place_id) AS rn FROM c) WHERE rn = 1)
SELECT w.id, w.dataset, b.street, b.city, b.postcode, b.type AS match_type, b.id IS NOT NULL AS found
FROM w LEFT JOIN best b ON b.id = w.id AND b.dataset = w.dataset"""


FORWARD_GEOCODE_GAZETTEER_SQL = f"""
SELECT id, dataset, lat, lon, street, city, postcode, match_type FROM ({sql_forward_results("SELECT * FROM property_store")})"""

REVERSE_GEOCODE_GAZETTEER_SQL = f"""
SELECT id, dataset, street, city, postcode, match_type FROM ({sql_reverse_results("SELECT * FROM property_store")})"""


def _sql_changed(pairs: dict[str, str]) -> str:
    return " OR ".join(f"({new}) IS DISTINCT FROM s.{c}" for c, new in pairs.items())


def sql_apply_forward(store: str, results: str) -> str:
    go = "(s.lat IS NULL AND (s.street IS NOT NULL OR s.city IS NOT NULL) AND r.id IS NOT NULL)"
    new = {
        "lat": f"CASE WHEN {go} THEN CASE WHEN r.found THEN CAST(r.lat AS DECIMAL(10,7)) END ELSE s.lat END",
        "lon": f"CASE WHEN {go} THEN CASE WHEN r.found THEN CAST(r.lon AS DECIMAL(10,7)) END ELSE s.lon END",
        "street": f"CASE WHEN {go} THEN coalesce(r.street, s.street) ELSE s.street END",
        "city": f"CASE WHEN {go} THEN coalesce(r.city, s.city) ELSE s.city END",
        "postcode": f"CASE WHEN {go} THEN coalesce(r.postcode, s.postcode) ELSE s.postcode END",
        "geocode_match": f"CASE WHEN {go} THEN CASE WHEN r.found THEN r.match_type END ELSE s.geocode_match END",
        "geocode_method": f"CASE WHEN {go} THEN 'forward' ELSE s.geocode_method END",
    }
    return _sql_apply(store, results, go, new)


def sql_apply_reverse(store: str, results: str, keep_on_miss: bool = True) -> str:
    go = "(s.lat IS NOT NULL AND s.street IS NULL AND r.id IS NOT NULL)"

    def addr(c: str) -> str:
        miss = f"s.{c}" if keep_on_miss else "NULL"
        return f"CASE WHEN {go} THEN CASE WHEN r.found THEN r.{c} ELSE {miss} END ELSE s.{c} END"

    new = {
        "street": addr("street"),
        "city": addr("city"),
        "postcode": addr("postcode"),
        "geocode_match": f"CASE WHEN {go} THEN CASE WHEN r.found THEN r.match_type END ELSE s.geocode_match END",
        "geocode_method": f"CASE WHEN {go} THEN 'reverse' ELSE s.geocode_method END",
    }
    return _sql_apply(store, results, go, new)


def _sql_apply(store: str, results: str, go: str, new: dict[str, str]) -> str:
    cols = []
    for c in schemas.PROPERTY_COLUMNS:
        if c in new:
            cols.append(f"{new[c]} AS {c}")
        elif c == "updated_at":
            cols.append(f"CASE WHEN {go} AND ({_sql_changed(new)}) THEN {_NOW_SQL} ELSE s.updated_at END AS updated_at")
        else:
            cols.append(f"s.{c}")
    return f"SELECT {', '.join(cols)} FROM ({store}) s LEFT JOIN ({results}) r ON r.id = s.id AND r.dataset = s.dataset"


_STORE_SQL = "SELECT * FROM property_store"

APPLY_FORWARD_RESULTS_SQL = sql_apply_forward(_STORE_SQL, sql_forward_results(_STORE_SQL))
APPLY_REVERSE_RESULTS_SQL = sql_apply_reverse(_STORE_SQL, sql_reverse_results(_STORE_SQL))
ENRICH_FROM_GAZETTEER_SQL = sql_apply_reverse(
    APPLY_FORWARD_RESULTS_SQL, sql_reverse_results(APPLY_FORWARD_RESULTS_SQL)
)


def sql_latest_response_results(method: str) -> str:
    return f"""
SELECT property_id AS id, dataset, outcome = 'hit' AS found, {_SQL_ITEM_FIELDS} FROM (
  SELECT *, row_number() OVER (PARTITION BY property_id, dataset ORDER BY requested_at DESC, response_id DESC) AS rn
  FROM ({_SQL_CHOSEN}) WHERE method = '{method}') WHERE rn = 1"""


_FORWARD_FROM_RESPONSES_SQL = sql_apply_forward(_STORE_SQL, sql_latest_response_results("forward"))
ENRICH_FROM_RESPONSES_SQL = sql_apply_reverse(_FORWARD_FROM_RESPONSES_SQL, sql_latest_response_results("reverse"))


GEOCODE_BACKLOG_SQL = f"""
WITH e AS (SELECT id, dataset, 'forward' AS method FROM property_store WHERE {_FORWARD_WORK}
           UNION ALL SELECT id, dataset, 'reverse' FROM property_store WHERE {_REVERSE_WORK}),
h AS (SELECT property_id AS id, dataset, method, count(*) AS attempts,
        count(*) FILTER (WHERE outcome = 'failed') AS failures, count(*) FILTER (WHERE outcome = 'empty') AS empties,
        count(*) FILTER (WHERE outcome = 'hit') AS hits,
        arg_max(outcome, (requested_at, response_id)) AS last_outcome, max(requested_at) AS last_requested_at
      FROM ({_SQL_CHOSEN}) GROUP BY ALL)
SELECT e.id, e.dataset, e.method, coalesce(h.attempts, 0) AS attempts, coalesce(h.failures, 0) AS failures,
  coalesce(h.empties, 0) AS empties, coalesce(h.hits, 0) AS hits, h.last_outcome, h.last_requested_at
FROM e LEFT JOIN h ON h.id = e.id AND h.dataset = e.dataset AND h.method = e.method"""
