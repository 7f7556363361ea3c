"""Physical plans keep their scale properties: no pair-producing joins, filters pushed to the scan."""

import inspect
import re

import pytest

from pricetide import reports
from tests.support import data_dir

REPORTS = {name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
           if fn.__module__ == reports.__name__}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_cartesian_or_nested_loop_join(spark, name):
    plan = _plan(REPORTS[name](spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name,pushed", [
    ("spot_rows_on_date", ["GreaterThanOrEqual(ts", "LessThan(ts", "EqualTo(availability_zone"]),
    ("price_moves_by_group", ["EqualTo(unit,Hrs)", "EqualTo(region_code,us-east-1)", "GreaterThan(price_per_unit"]),
    ("price_cuts", ["StringStartsWith(instance_type,g4)", "EqualTo(operating_system,RHEL)"]),
    ("spot_history_by_prefix", ["StringStartsWith(instance_type,p3)"]),
    ("spot_history_request", ["In(availability_zone, [us-east-1a", "In(instance_type, [", "LessThanOrEqual(ts,2026-09-30T12:00)"]),
])
def test_filters_reach_the_scan(spark, name, pushed):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(REPORTS[name](spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    for fragment in pushed:
        assert fragment in plan, fragment


def test_wide_parse_is_code_generated(spark):
    df = reports.parse_price_rows(spark, data_dir("sf0.01"))
    df.collect()
    assert "*(" in _plan(df)


@pytest.mark.parametrize("name", ["ingest_spot_pages", "first_price_per_key", "running_distinct_keys", "pages_until_covered", "sample_spot_by_coverage"])
def test_page_contents_are_not_shuffled(spark, name):
    plan = REPORTS[name](spark, data_dir("sf0.01"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanged = re.findall(r"\) Exchange.*\nInput.*", plan)
    assert exchanged and not any("spot_price_history" in columns for columns in exchanged)


def test_parsed_files_are_excluded_without_a_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Broadcast" not in _plan(reports.unparsed_files(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
