"""Physical-plan properties the jobs rely on for scale."""

import pytest

from tests.conftest import sf_dir
from tripspark.plans import reports, requests, weekly


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
                                 
                                 requests.answer_box_requests])
def test_no_nested_loop_or_cartesian_join(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [ weekly.weekly_trips_in_box,
                                 reports.top_regions_latest_datasource, reports.regions_for_datasource])
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_scan(spark):
    box = weekly.weekly_trips_in_box(spark, sf_dir("sf0.001"))
    plan = box._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(And(GreaterThanOrEqual(origin_lon" in plan
    ds = reports.regions_for_datasource(spark, sf_dir("sf0.001"))
    plan = ds._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(datasource,cheap_mobile)" in plan and "ReadSchema: struct<region:string,datasource:string>" in plan
    regions = weekly.weekly_trips_by_regions(spark, sf_dir("sf0.001"))
    plan = regions._jdf.queryExecution().executedPlan().toString()
    assert "In(region" in plan and "ReadSchema: struct<region:string,datetime:timestamp_ntz>" in plan
