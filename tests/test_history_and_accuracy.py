"""Property versions, geocoder errors, count changes and the lasting report, against plain Python."""

import math

import pytest
from pyspark.sql import functions as F

from plotline import jobs
from plotline.operators import cleaning, report
from tests.compare import bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_versions_of_a_property(spark, data_dir):
    # Made-up import lines: a repeat, a change, a batch without the property, a value that returns.
    lines = [(1, 1, "Brno", None), (1, 2, "Praha", None), (2, 1, "Praha", None), (4, 1, "Praha", "x"), (5, 1, "Praha", None)]
    empty = jobs.clean_property_rows(spark, f"{data_dir}/sf0.001").limit(0)
    rows = spark.createDataFrame(lines, "batch_id long, line_no long, city string, street string")
    rows = rows.selectExpr("*", "7L AS id", "'amenity' AS dataset", "'a.csv' AS source_file")
    found = cleaning.property_history(empty.unionByName(rows, allowMissingColumns=True)).orderBy("from_batch")
    assert [tuple(r) for r in found.select("from_batch", "until_batch", "imports", "changed", "city", "street").collect()] == [
        (1, 4, 2, [], "Praha", None),
        (4, 5, 1, ["street"], "Praha", "x"),
        (5, None, 1, ["street"], "Praha", None),
    ]


def test_current_versions_are_the_latest_rows(spark, tables):
    history = jobs.property_history(spark, tables)
    values = ["id", "dataset", *history.columns[history.columns.index("subject_id") :]]
    current = history.where("until_batch IS NULL").select(values)
    assert bag(current.collect()) == bag(jobs.latest_import_rows(spark, tables).select(values).collect())


def test_geocode_accuracy(spark, tables):
    positions = jobs.table(spark, tables, "property_store").select("id", "dataset", "district", "gps_text").collect()
    asked = {r.response_id: r.requested_at for r in jobs.table(spark, tables, "geocode_responses").collect()}
    latest = {}
    for r in jobs.parse_geocode_responses(spark, tables).where("method = 'forward'").collect():
        key, order = (r.property_id, r.dataset), (asked[r.response_id], r.response_id)
        if r.lat is not None and r.lon is not None and (key not in latest or order > latest[key][0]):
            latest[key] = order, r
    parsed = spark.createDataFrame(positions).select("*", *[c.alias(n) for c, n in zip(jobs.parse_gps("gps_text"), ("lat", "lon"))])
    errors = {}
    for p in parsed.where("lat IS NOT NULL").collect():
        if (p.id, p.dataset) in latest:
            answer, lat, lon = latest[p.id, p.dataset][1], float(p.lat), float(p.lon)
            km = 111.32 * math.hypot(answer.lat - lat, (answer.lon - lon) * math.cos(math.radians(lat)))
            errors.setdefault((p.district, answer.match_type), []).append(km)
    found = {(r.district, r.match_type): r[2:] for r in jobs.geocode_accuracy(spark, tables).collect()}
    assert found.keys() == errors.keys()
    for group, km in errors.items():
        km.sort()
        n = len(km)
        assert found[group][0] == n
        assert found[group][1:] == pytest.approx((km[-(-n // 2) - 1], km[-(-n * 9 // 10) - 1], km[-1]), abs=1e-7)


def test_stale_count_impact(spark, tables):
    before = {(r.id, r.dataset): r.amenity_count for r in jobs.count_within_radius(spark, tables).collect()}
    expected = {}
    for r in jobs.refresh_properties(spark, tables).where("dataset = 'apartment'").collect():
        expected.setdefault(r.district, []).append((before.get((r.id, r.dataset)), r.amenity_count))
    found = {r.district: tuple(r[1:]) for r in jobs.stale_count_impact(spark, tables).collect()}
    assert found.keys() == expected.keys()
    for district, counts in expected.items():
        changes = [abs(a - b) for b, a in counts if a is not None and b is not None]
        first = sum(b is None and a is not None for b, a in counts)
        lost = sum(b is not None and a is None for b, a in counts)
        changed = sum(c > 0 for c in changes)
        assert found[district] == (len(counts), len(changes), changed, sum(changes), max(changes, default=None), first, lost)


def test_published_report(spark, tables):
    published = jobs.published_report(spark, tables)
    inputs = jobs._properties(spark, tables), jobs._territories(spark, tables), jobs._offices(spark, tables)
    assert bag(published.collect()) == bag(report.property_report(*inputs, "if_present").collect())
    assert published.dtypes == report.property_report(*inputs).dtypes
    strict = jobs.property_report(spark, tables).filter(F.col("no_territory") == 0)
    assert published.filter(F.col("no_territory") == 0).count() >= strict.count() > 0
