"""Approximate queries against exact brute-force answers on the test tables."""

import math

import pytest
from pyspark.sql import functions as F

from clickcredit.operators.enrich import search_hits
from clickcredit.plans import report_queries as RQ
from clickcredit.plans.job import attributed_hits
from clickcredit.sources.hitlog import read_hits


@pytest.fixture(scope="module")
def attributed(spark, sf001):
    return attributed_hits(read_hits(spark, sf001))


def test_approx_visitors_within_bound(spark, sf001):
    approx = {(r[0], r[1]): r[2] for r in RQ.approx_visitors_by_engine_keyword(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in RQ.visitors_by_engine_keyword(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for pair, n in exact.items():
        assert abs(approx[pair] - n) <= max(2, 0.05 * n), pair


def test_approx_quantiles_are_actual_values_near_rank(spark, sf001, attributed):
    purchases = attributed.filter(F.col("is_purchase") == 1).groupBy("last_engine").agg(
        F.sort_array(F.collect_list(F.col("revenue").cast("double"))).alias("values")
    )
    exact = {r[0]: r[1] for r in purchases.collect()}
    got = RQ.approx_purchase_amount_quantiles(spark, sf001).collect()
    assert {r[0] for r in got} == set(exact)
    for engine, count, p50, p90 in got:
        values = exact[engine]
        n = len(values)
        assert count == n
        for q, v in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (engine, q)


def test_approx_top_keywords_within_bound(spark, sf001):
    hits = search_hits(read_hits(spark, sf001)).filter(F.col("keyword").isNotNull())
    exact = {r[0]: r[1] for r in hits.groupBy("keyword").count().collect()}
    total = sum(exact.values())
    ordered = sorted(exact.values(), reverse=True)
    kth = ordered[19] if len(ordered) >= 20 else 0
    got = {r[0]: r[1] for r in RQ.approx_top_keywords(spark, sf001).collect()}
    assert len(got) <= 20
    for keyword, count in got.items():
        assert abs(count - exact[keyword]) <= 0.005 * total
        assert exact[keyword] >= kth - 0.01 * total
    for keyword, count in exact.items():
        if count > kth + 0.01 * total:
            assert keyword in got


def test_search_phrases_sum_to_engine_revenue(spark, sf001):
    phrases = RQ.revenue_by_search_phrase(spark, sf001)
    per_engine = {r[0]: r[1] for r in phrases.groupBy("search_engine_domain").agg(F.sum("revenue")).collect()}
    engines = {r[0]: r[1] for r in RQ.revenue_by_engine(spark, sf001).collect()}
    assert per_engine.keys() == engines.keys()
    for engine, revenue in engines.items():
        assert abs(per_engine[engine] - revenue) < 1e-6
    keywords = RQ.revenue_by_engine_keyword(spark, sf001).count()
    spellings = phrases.agg(F.sum("spellings")).first()[0]
    nulls = phrases.filter(F.col("search_phrase").isNull()).count()
    assert spellings + nulls == keywords
