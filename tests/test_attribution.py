"""Last-touch attribution and the report on a hand-computed timeline, plus
the hot-visitor split against the plain window."""

import random

import pytest
from pyspark.sql import functions as F

from clickcredit.operators.attribution import SkewPolicy, timelines
from clickcredit.operators.enrich import with_purchase_flag, with_search_fields
from clickcredit.operators.report import rank_report, ranked
from clickcredit.plans.job import attributed_hits, keyword_report
from tests.hit_cases import TIMELINE, TIMELINE_REPORT, hits_frame, timeline_rows

SPLIT = SkewPolicy(min_hot_rows=20, part_rows=30)


def _attributed(spark, rows, **kw):
    out = attributed_hits(hits_frame(spark, rows), keep=("hit_id",), **kw)
    return {r["hit_id"]: (r["last_engine"], r["last_keyword"], float(r["revenue"])) for r in out.collect()}


def test_timeline_last_touch(spark):
    rows = timeline_rows()
    random.Random(7).shuffle(rows)
    got = _attributed(spark, rows)
    for hit, *_, engine, keyword, revenue in TIMELINE:
        assert got[hit] == (engine, keyword, float(revenue)), hit


def test_timeline_report_in_rank_order(spark):
    report = rank_report(keyword_report(hits_frame(spark, timeline_rows())))
    assert [tuple(r) for r in report.collect()] == TIMELINE_REPORT


def test_global_rank_numbers_report_order(spark):
    out = ranked(keyword_report(hits_frame(spark, timeline_rows()))).collect()
    assert [r["rank"] for r in out] == list(range(1, len(TIMELINE_REPORT) + 1))
    assert [(r[1], r[2], r[3]) for r in out] == TIMELINE_REPORT


def test_numeric_time_order_and_same_second_purchase(spark):
    rows = [
        ("a", "v", "1000", "1", "A;x;1;5;", "http://shop.example/", "f"),
        ("b", "v", "999", None, None, "http://www.bing.com/?q=early", "f"),
        # Same second: the search hit sorts before the purchase.
        ("c", "w", "50", "1", "A;x;1;7;", "http://shop.example/", "f"),
        ("d", "w", "50", None, None, "http://www.google.com/?q=same", "f"),
        # ISO text sorts before numbers (NULL as a number), then as text.
        ("e", "x", "2026-03-01T00:00:00Z", None, None, "http://www.yahoo.com/?p=iso", "f"),
        ("g", "x", "1", "1", "A;x;1;3;", "http://shop.example/", "f"),
    ]
    got = _attributed(spark, rows)
    assert got["a"][:2] == ("bing.com", "early")
    assert got["c"][:2] == ("google.com", "same")
    assert got["g"][:2] == ("yahoo.com", "iso")


def test_null_ip_is_one_visitor_and_empty_keyword_replaces(spark):
    rows = [
        ("a", None, "1", None, None, "http://www.google.com/?q=one", "f"),
        ("b", None, "2", None, None, "http://www.google.com/?q=", "f"),
        ("c", None, "3", "1", "A;x;1;4;", "http://shop.example/", "f"),
    ]
    got = _attributed(spark, rows)
    assert got["c"] == ("google.com", "", 4.0)


def test_later_hits_never_change_earlier_attribution(spark):
    base = timeline_rows()
    extra = [("z1", "198.51.100.7", "1800000000", "1", "A;x;1;9;", "http://www.bing.com/?q=later", "feed/a.tsv")]
    before = _attributed(spark, base)
    after = _attributed(spark, base + extra)
    assert all(after[h] == v for h, v in before.items())


def test_row_order_and_partitioning_do_not_change_report(spark):
    rows = timeline_rows() * 3
    random.Random(3).shuffle(rows)
    df = hits_frame(spark, rows).repartition(5)
    got = sorted(keyword_report(df).collect(), key=lambda r: (str(r[0]), str(r[1])))
    want = sorted([(e, k, v * 3) for e, k, v in TIMELINE_REPORT], key=lambda r: (str(r[0]), str(r[1])))
    assert [tuple(r) for r in got] == want


def _skewed_rows(n_hot=400, seed=11):
    """A proxy address with most hits, a NULL-address visitor, repeated rows,
    same-second ties and unreadable times (all invented for the test)."""
    rnd = random.Random(seed)
    refs = [
        "http://www.google.com/search?q=tea+pot",
        "http://www.bing.com/?q=Mug",
        "http://search.yahoo.com/?p=kettle",
        "http://shop.example/search/?k=cups",
        "http://shop.example/cart",
        "http://shop.example/p/1",
        None,
    ]
    rows = []
    for i in range(n_hot):
        t = str(1772000000 + rnd.randint(0, 5000)) if rnd.random() > 0.03 else rnd.choice([None, "2026-03-01T00:00:00Z", "1772000000123"])
        purchase = rnd.random() < 0.2
        rows.append((f"p{i}", "100.64.0.1", t, "1" if purchase else "2", f"A;x;1;{rnd.randint(1, 50)};",
                     rnd.choice(refs), f"feed/{i % 3}.tsv"))
    for i in range(60):
        rows.append((f"n{i}", None, str(1772000000 + rnd.randint(0, 5000)), rnd.choice(["1", None]),
                     f"B;y;1;{rnd.randint(1, 9)};", rnd.choice(refs), f"feed/{i % 3}.tsv"))
    for i in range(80):
        rows.append((f"v{i}", f"10.0.0.{i % 9}", str(1772000000 + rnd.randint(0, 5000)), rnd.choice(["1", "2"]),
                     f"C;z;1;{rnd.randint(1, 9)};", rnd.choice(refs), f"feed/{i % 3}.tsv"))
    rows += rows[::37]  # re-delivered copies
    return rows


@pytest.mark.parametrize("scope", [(), ("feed_file",)])
def test_hot_visitor_split_equals_plain_window(spark, scope):
    df = hits_frame(spark, _skewed_rows())
    cols = ["hit_id", "last_engine", "last_keyword", "seq", "copy"]
    plain = attributed_hits(df, keep=("hit_id",), scope=scope, seq="seq", copy_flag="copy", policy=None).select(*cols)
    split = attributed_hits(df, keep=("hit_id",), scope=scope, seq="seq", copy_flag="copy", policy=SPLIT).select(*cols)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)


def test_many_hot_visitors_with_bursts_and_unreadable_times(spark):
    """1,200 visitors above the threshold; half of their hits fall in a burst over a few steps."""
    rnd = random.Random(5)
    refs = ["http://www.google.com/?q=pan", "http://www.bing.com/?q=lid", "http://shop.example/?k=jug", None, None]
    rows = []
    for visitor in range(1200):
        for i in range(6):
            second = 1772000000 + (rnd.randint(0, 200) if i % 2 else rnd.randint(0, 900_000))
            time = rnd.choice([str(second)] * 4 + [f"{second}{i:03}", f"2026-03-0{i + 1}T0{i}:1{i}:00Z", "", None])
            rows.append((f"{visitor}-{i}", f"v{visitor}", time, rnd.choice(["1", "2"]), "A;x;1;2;", rnd.choice(refs), "f"))
    df = hits_frame(spark, rows)
    plain, split = (
        attributed_hits(df, keep=("hit_id",), seq="seq", policy=policy).select("hit_id", "last_engine", "last_keyword", "seq")
        for policy in (None, SkewPolicy(min_hot_rows=5, part_rows=100))
    )
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))


@pytest.mark.parametrize("time", ["1772000000", None])
def test_a_visitor_of_one_moment_is_spread_over_tasks(spark, time):
    """A thousand hits with one time, most of them equal in all that orders hits."""
    refs = ["http://www.google.com/?q=pan", "http://www.shop.example/cart"]
    rows = [(f"h{i:04}", "100.64.0.1", time, "1", "A;x;1;2;", refs[i > 20], "f") for i in range(1000)]
    hits = with_search_fields(with_purchase_flag(hits_frame(spark, rows)))
    parts = timelines(hits, policy=SkewPolicy(min_hot_rows=500, part_rows=100), tie="hit_id")
    sizes = [r["count"] for r in parts[1].hits.groupBy("_part").count().collect()]
    assert len(sizes) >= 5 and max(sizes) <= 300
    split = attributed_hits(hits_frame(spark, rows), policy=SkewPolicy(min_hot_rows=500, part_rows=100))
    assert [tuple(r) for r in split.groupBy("last_engine", "last_keyword").count().collect()] == [("google.com", "pan", 1000)]


def test_copies_flagged_once(spark):
    rows = _skewed_rows()
    df = hits_frame(spark, rows)
    out = attributed_hits(df, keep=("hit_id",), copy_flag="copy", policy=SPLIT)
    kept = out.filter(~F.col("copy")).select("hit_id")
    assert kept.count() == kept.distinct().count() == len({r[0] for r in rows})


@pytest.mark.parametrize("policy", [None, SPLIT])
def test_within_file_attribution_equals_file_scope(spark, policy):
    rows = _skewed_rows()
    # A few rows without a file: NULL is one group of its own.
    rows = [r if i % 50 else (*r[:6], None) for i, r in enumerate(rows)]
    df = hits_frame(spark, rows)
    cols = ["hit_id", "last_engine", "last_keyword"]
    both = attributed_hits(df, keep=("hit_id", "feed_file"), within=("feed_file",), policy=policy)
    whole = attributed_hits(df, keep=("hit_id",)).select(*cols)
    per_file = attributed_hits(df, keep=("hit_id",), scope=("feed_file",)).select(*cols)
    got_whole = both.select(*cols)
    got_file = both.select("hit_id", F.col("last_engine_within").alias("last_engine"),
                           F.col("last_keyword_within").alias("last_keyword"))
    assert sorted(map(tuple, got_whole.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    assert sorted(map(tuple, got_file.collect()), key=str) == sorted(map(tuple, per_file.collect()), key=str)
