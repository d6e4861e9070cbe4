"""Laws that tie the reports together, on the test tables."""

import os

import pytest
from pyspark.sql import functions as F

from clickcredit.plans import hit_queries as HQ
from clickcredit.plans import report_queries as RQ


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _pairs(df, value="revenue"):
    return {(r[0], r[1]): r[2] for r in df.select("search_engine_domain", "search_keyword", value).collect()}


def _close(a, b):
    return abs(a - b) < 1e-6


def test_report_total_equals_hit_revenue(spark, folder):
    report = RQ.revenue_by_engine_keyword(spark, folder).agg(F.sum("revenue")).first()[0]
    hits = HQ.hit_purchase_revenue(spark, folder).agg(F.sum("revenue")).first()[0]
    assert _close(report, float(hits))


def test_purchases_sum_to_report(spark, folder):
    report = _pairs(RQ.revenue_by_engine_keyword(spark, folder))
    purchases = HQ.attributed_purchases(spark, folder).groupBy("last_engine", "last_keyword").agg(
        F.sum("revenue").cast("double").alias("revenue")
    )
    summed = {(r[0], r[1]): r[2] for r in purchases.collect()}
    for pair, revenue in report.items():
        if revenue != 0:
            assert _close(summed[pair], revenue), pair


def test_days_engines_and_keywords_roll_up_to_report(spark, folder):
    report = RQ.revenue_by_engine_keyword(spark, folder)
    daily = RQ.daily_keyword_performance(spark, folder).groupBy("search_engine_domain", "search_keyword").agg(
        F.sum("revenue").alias("revenue")
    )
    want = _pairs(report)
    got = _pairs(daily)
    assert want.keys() == got.keys() and all(_close(got[k], v) for k, v in want.items())
    by_engine = {r[0]: r[1] for r in report.groupBy("search_engine_domain").agg(F.sum("revenue")).collect()}
    engines = {r[0]: r[1] for r in RQ.revenue_by_engine(spark, folder).collect()}
    assert by_engine.keys() == engines.keys() and all(_close(engines[k], v) for k, v in by_engine.items())
    by_keyword = {r[0]: r[1] for r in report.groupBy("search_keyword").agg(F.sum("revenue")).collect()}
    keywords = {r[0]: r[1] for r in RQ.revenue_by_keyword(spark, folder).collect()}
    assert by_keyword.keys() == keywords.keys() and all(_close(keywords[k], v) for k, v in by_keyword.items())
    shares = RQ.revenue_by_engine(spark, folder).agg(F.sum("share")).first()[0]
    assert _close(shares, 1.0)


def test_scope_gap_sums_to_zero(spark, folder):
    gap = RQ.attribution_scope_gap(spark, folder).agg(F.sum("gap")).first()[0]
    assert abs(gap) < 1e-6


def test_dedup_total_equals_distinct_hit_revenue(spark, folder):
    total = RQ.dedup_keyword_performance(spark, folder).agg(F.sum("revenue")).first()[0]
    distinct = HQ.hit_purchase_revenue(spark, folder).dropDuplicates(["hit_id"]).agg(F.sum("revenue")).first()[0]
    assert _close(total, float(distinct))


def test_own_engine_and_keyword_are_their_own_last_touch(spark, folder):
    hits = HQ.attributed_hits(spark, folder)
    broken = hits.filter(
        (F.col("final_referral").isNotNull() & ~F.col("final_referral").eqNullSafe(F.col("last_final_referral")))
    )
    assert broken.count() == 0
