"""Plan shape of the report: JVM-only expressions, one window, few shuffles,
and a scan that reads only the columns the report uses."""

import re

from clickcredit.operators.report import rank_report
from clickcredit.plans.job import keyword_report
from clickcredit.sources.hitlog import read_hits


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    df.collect()
    plan = _plan(df)
    return plan.split("== Initial Plan ==")[0]


def test_report_plan_shape(spark, sf001):
    report = rank_report(keyword_report(read_hits(spark, sf001)))
    plan = _final_plan(report)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # From the aggregate down to the scan: one window and one shuffle of the hits.
    hits = plan[plan.index("Exchange hashpartitioning(last_engine") :].split("FileScan")[0]
    assert len(re.findall(r"\bWindow\b", hits)) == 1
    assert re.findall(r"Exchange \w+\((\w+)", hits) == ["last_engine", "_visitor"]
    assert len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobin)", plan.split("FileScan")[0])) == 3
    assert "partial_sum" in plan


def test_plan_building_only_counts_rows(spark, sf001):
    sc = spark.sparkContext
    hits = read_hits(spark, sf001)  # reading the Parquet footers is a job of its own
    sc.setJobGroup("plan-building", "building the report plan")
    try:
        keyword_report(hits)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # Both jobs of a count; no hits per visitor in a log too short for hot ones.
    assert len(sc.statusTracker().getJobIdsForGroup("plan-building")) <= 2


def test_scan_reads_only_used_columns(spark, sf001):
    report = keyword_report(read_hits(spark, sf001))
    plan = report._jdf.queryExecution().executedPlan().toString()
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    for schema in schemas:
        names = {field.split(":")[0] for field in schema.split(",")}
        assert names <= {"ip", "hit_time_gmt", "referrer", "event_list", "product_list"}, schema
