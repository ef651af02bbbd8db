"""Tables that the catalog switches, divided tables, and tables in the order of their area."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plotline import jobs, schemas
from plotline.operators import addresses, star
from plotline.plans import increment
from plotline.sources.store import TableStore, default_store

NOW = dt.datetime(2025, 2, 1)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"), database=f"db_{os.urandom(4).hex()}")


def test_a_reader_keeps_the_version_it_has_opened(spark, store):
    store.publish(spark.range(3), "numbers")
    before = store.read("numbers")
    store.publish(spark.range(5).withColumn("more", F.lit("x")), "numbers")
    assert before.count() == 3 and store.read("numbers").columns == ["id", "more"]
    assert spark.newSession().table(f"{store.database}.numbers").count() == 5
    assert not [name for _, _, names in os.walk(store.root) for name in names if "current" in name or "pointer" in name]


def test_a_merge_leaves_untouched_parts_alone(spark, store):
    rows = spark.range(1000).select(F.col("id").alias("k"), F.lit(0).alias("v"), F.lit("kept").alias("hidden"))
    store.publish_parts(rows, "t", ["k"], parts=16, hidden=["hidden"])
    before = store.folders("t")
    news = spark.createDataFrame([(5, 1), (5000, 1)], "k bigint, v int")

    def merge(stored, new):
        assert "hidden" in stored.columns
        return stored.join(new.select("k"), "k", "left_anti").unionByName(new.withColumn("hidden", F.lit("new")))

    merged = store.merge_parts("t", news, ["k"], merge, {"note.batch": "7"})
    after = store.folders("t")
    assert 1 <= sum(before[part] != after[part] for part in before) <= 2
    assert merged.columns == ["k", "v"] and merged.count() == 1001
    assert [row["k"] for row in merged.where("v = 1").orderBy("k").collect()] == [5, 5000]
    assert store.properties("t")["note.batch"] == "7"
    store.merge_parts("t", news.limit(0), ["k"], merge)
    assert store.folders("t") == after and store.properties("t")["note.batch"] == "7"


def test_an_empty_divided_table_can_be_filled(spark, store):
    rows = spark.range(3).withColumnRenamed("id", "k")
    assert store.publish_parts(rows.limit(0), "t", ["k"], parts=4).count() == 0
    assert store.merge_parts("t", rows, ["k"], lambda stored, new: stored.unionByName(new)).count() == 3


def test_a_batch_that_repeats_known_values_changes_nothing(spark, store, data_dir):
    folder = f"{data_dir}/sf0.001"
    territories, rows = jobs._territories(spark, folder), jobs._raw_rows(spark, folder).where("batch_id >= 11")
    stored = jobs._properties(spark, folder).withColumn("territory_key", F.lit(None).cast("string")).select(schemas.REFRESHED_COLUMNS)
    store.publish_parts(stored, "p", schemas.PROPERTY_KEY, parts=8)
    first = increment.apply_batch(store, "p", rows, territories, NOW)
    assert first.where("change = 'updated' AND size(changed) = 0").isEmpty() and not first.isEmpty()
    folders = store.folders("p")
    assert increment.apply_batch(store, "p", rows, territories, NOW).isEmpty()
    assert store.folders("p") == folders


def test_an_area_filter_skips_files(spark, data_dir):
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        facts = jobs.report_star_schema(spark, f"{data_dir}/sf0.01")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    files = facts.groupBy(F.input_file_name().alias("file")).agg(F.min("region").alias("low"), F.max("region").alias("high"))
    region = facts.where("region IS NOT NULL").agg(F.max("region")).first()[0]
    every = files.collect()
    # Each file's own statistics rule it out unless the region lies between its bounds.
    assert len(every) > 3 and sum(row["low"] is not None and row["low"] <= region <= row["high"] for row in every) <= len(every) / 2


def test_broken_links_are_found(spark):
    facts = spark.createDataFrame([(1,), (2,), (3,), (None,)], "territory_code bigint")
    dimension = spark.createDataFrame([(1,), (2,), (2,)], "territory_code bigint")
    assert sorted(row[0] for row in star.broken_links(facts, dimension, "territory_code").collect()) == [2, 3]


# Made-up buildings: id, street, city, postcode, lat, lon.
BUILDINGS = [
    (1, "Dlouhá 1", "Brod", "100 00", "50.0000000", "14.0000000"),
    (2, "dlouha1", "BROD", "10000", "50.0015000", "14.0000000"),
    (3, "Dlouhá 1", "Brod", None, "50.0030000", "14.0000000"),  # linked with 1 only through 2
    (4, "Dlouhá 1", "Brod", "200 00", "50.0000000", "14.0000000"),  # another postcode
    (5, "Krátká 2", "Brod", "100 00", None, None),
    (6, "Krátká 2", "Brod", "100 00", "50.0000000", "14.0000000"),
    (7, "Krátká 2", "Brod", "100 00", "51.0000000", "14.0000000"),  # far away, but linked through 5
    (8, " ", "Brod", "100 00", "50.0000000", "14.0000000"),
    (9, None, "Brod", "100 00", "50.0000000", "14.0000000"),
]


def test_buildings_are_connected_through_other_rows(spark):
    rows = spark.createDataFrame([(*row, "amenity") for row in BUILDINGS], "id bigint, street string, city string, postcode string, lat string, lon string, dataset string")
    rows = rows.withColumns({c: F.col(c).cast("decimal(10,7)") for c in ("lat", "lon")})
    store = default_store(spark)
    found = addresses.duplicate_buildings(rows, lambda df: store.stage(df, "test")).collect()
    assert {row["id"]: (row["building_id"], row["members"]) for row in found} == {
        1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 3), 6: (5, 3), 7: (5, 3), 8: (8, 1), 9: (9, 1)
    }


def test_misspelled_addresses(spark):
    points = [(1, "Dlouhá 12", "Praha", "11000", 2), (2, "Dlouhá 12", "Praha", "11000", 1), (3, None, "Aš", None, 1), (4, "Dlouhá 13", "Praha", "11000", 1)]
    points = spark.createDataFrame(points, "place_id bigint, street string, city string, postcode string, rank int")
    typed = {"dlouha 12,  PRAHA, 11000": (0, 2), "Douhá 12, Prahaa, 11000": (2, 2), "Dlouhá 21, Praha, 11000": None, "Duhá 12, Prahaa, 11000": None, "A": (1, 3), "": (2, 3), None: None}
    rows = spark.createDataFrame(list(enumerate(typed)), "response_id bigint, typed string")
    found = addresses.tolerant_geocode(rows, points.withColumns({"lat": F.lit(1.0), "lon": F.lit(2.0)})).collect()
    assert {row["typed"]: row["edits"] if row["edits"] is None else (row["edits"], row["place_id"]) for row in found} == typed
