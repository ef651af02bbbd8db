"""Physical plan properties the jobs rely on at scale."""

import pytest

from plotline import jobs


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("job", [jobs.count_within_radius, jobs.radius_pairs, jobs.reverse_geocode_gazetteer])
def test_radius_joins_are_equi_joins(spark, tables, job):
    plan = executed_plan(job(spark, tables))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [jobs.property_report, jobs.quality_summary, jobs.upsert_preserve, jobs.enrich_from_responses])
def test_no_python_evaluation(spark, tables, job):
    plan = executed_plan(job(spark, tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_report_links_without_shuffling_properties(spark, tables):
    plan = executed_plan(jobs.property_report(spark, tables))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_prunes_columns(spark, tables):
    plan = executed_plan(jobs.located_points(spark, tables))
    assert "ReadSchema: struct<id:bigint,dataset:string,lat:decimal(10,7),lon:decimal(10,7)>" in plan
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon)]" in plan
