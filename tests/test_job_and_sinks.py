"""The batch job end to end: a tab-separated hit log in, one report file out."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from clickcredit.plans.job import run
from clickcredit.sources.hitlog import MissingColumnsError, read_hit_log
from clickcredit.sources.sinks import dated_report_name, publish_dated_reports, publish_report, read_dated_reports, read_report, write_report
from tests.hit_cases import HIT_COLUMNS, TIMELINE_REPORT, timeline_rows


def _write_tsv(path, columns, rows):
    with open(path, "w", encoding="utf-8") as out:
        out.write("\t".join(columns) + "\n")
        for row in rows:
            out.write("\t".join("" if v is None else v for v in row) + "\n")


def _part_files(folder):
    return [f for f in os.listdir(folder) if f.startswith("part-")]


def test_job_writes_one_ranked_file(spark, scratch_dir):
    # Columns in a different order plus an unused one: binding is by name.
    columns = ["referrer", "extra", *[c for c in HIT_COLUMNS if c != "referrer"]]
    rows = [(r[5], "x", *[v for i, v in enumerate(r) if i != 5]) for r in timeline_rows()]
    src = os.path.join(scratch_dir, "hit_data.tsv")
    _write_tsv(src, columns, rows)
    out = os.path.join(scratch_dir, "out")
    os.makedirs(out)
    with open(os.path.join(out, "stale.csv"), "w") as f:
        f.write("old")
    run(spark, src, out)
    parts = _part_files(out)
    assert len(parts) == 1 and not os.path.exists(os.path.join(out, "stale.csv"))
    lines = open(os.path.join(out, parts[0]), encoding="utf-8").read().splitlines()
    assert lines[0] == "Search Engine Domain,Search Keyword,Revenue"
    assert lines[1] == "google.com,rake,77.00"
    assert [tuple(r) for r in read_report(spark, out).collect()] == TIMELINE_REPORT


def test_missing_used_column_fails(spark, scratch_dir):
    src = os.path.join(scratch_dir, "bad.tsv")
    _write_tsv(src, ["hit_id", "ip", "hit_time_gmt", "event_list", "product_list"], [("1", "a", "1", "1", "A;x;1;2;")])
    with pytest.raises(MissingColumnsError):
        read_hit_log(spark, src)


def test_malformed_purchase_price_fails_and_writes_nothing(spark, scratch_dir):
    rows = timeline_rows() + [("bad", "192.0.2.9", "1700000000", "1", "A;x;1;FREE;", "http://shop.example/", "f")]
    src = os.path.join(scratch_dir, "hits.tsv")
    _write_tsv(src, HIT_COLUMNS, rows)
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(PySparkException, match="malformed price"):
        run(spark, src, out)
    assert not os.path.exists(out) or not _part_files(out)


def test_report_file_round_trip_keeps_values(spark, scratch_dir):
    # Invented keywords with quotes, commas, padding and an empty value.
    rows = [("google.com", "teapot", 300.0), (None, None, 40.0), ("bing.com", "", 0.0), ("bing.com", " a ", 12345678.9),
            ("yahoo.com", 'say "hi", ok', 1.5), ("yahoo.com", None, 2.0), ("x.com", "back\\slash", -3.25)]
    df = spark.createDataFrame(rows, "search_engine_domain string, search_keyword string, revenue double")
    folder = os.path.join(scratch_dir, "report")
    write_report(df, folder)
    text = open(os.path.join(folder, _part_files(folder)[0]), encoding="utf-8").read()
    assert "12345678.90" in text and "E7" not in text
    back = sorted(map(tuple, read_report(spark, folder).collect()), key=str)
    assert back == sorted(rows, key=str)


def test_publish_replaces_same_day_keeps_other_days(spark, scratch_dir):
    df = spark.createDataFrame(TIMELINE_REPORT, "search_engine_domain string, search_keyword string, revenue double")
    first = publish_report(df, scratch_dir, "2026-03-30")
    publish_report(df, scratch_dir, "2026-03-31")
    path = publish_report(df.limit(2), scratch_dir, "2026-03-31")
    names = sorted(n for n in os.listdir(scratch_dir) if not n.startswith("."))
    assert names == [dated_report_name("2026-03-30"), dated_report_name("2026-03-31")]
    assert path.endswith("2026-03-31_SearchKeywordPerformance.tab") and first.endswith("2026-03-30_SearchKeywordPerformance.tab")
    lines = open(os.path.join(scratch_dir, dated_report_name("2026-03-31")), encoding="utf-8").read().splitlines()
    assert lines[0] == "Search Engine Domain\tSearch Keyword\tRevenue"
    assert len(lines) == 3
    assert [tuple(r) for r in read_report(spark, os.path.join(scratch_dir, dated_report_name("2026-03-30")), sep="\t").collect()] == TIMELINE_REPORT


def test_stage_views_hold_each_stage(spark):
    from clickcredit.plans.sql_queries import STAGE_VIEWS, register_views
    from tests.hit_cases import hits_frame

    stages = register_views(hits_frame(spark, timeline_rows()))
    assert tuple(stages) == STAGE_VIEWS
    for name, df in stages.items():
        assert spark.table(name).exceptAll(df).count() == 0
    assert spark.table("updated_hit_df").count() == spark.table("updated_hit_df_with_keyword").count() == 12
    got = [tuple(r) for r in spark.sql("SELECT * FROM final_df ORDER BY revenue DESC, search_engine_domain NULLS FIRST, search_keyword NULLS FIRST").collect()]
    assert got == TIMELINE_REPORT


def test_job_usage_without_output_folder():
    from clickcredit.plans.job import main

    assert main(["only-an-input.tsv"]) == 2


def test_publishing_a_day_again_replaces_only_that_day(spark, scratch_dir):
    schema = "run_date date, search_engine_domain string, search_keyword string, revenue double"

    def publish(*rows):
        days = spark.createDataFrame([(dt.date(2026, 3, day), *rest) for day, *rest in rows], schema)
        return [os.path.basename(path) for path in publish_dated_reports(days, scratch_dir)]

    assert publish((1, "a.com", " x ", 1.0), (2, None, None, 5.0), (2, "a.com", "", 7.5)) == [dated_report_name(f"2026-03-0{day}") for day in (1, 2)]
    publish((1, "b.com", "y", 2.0))
    lines = open(os.path.join(scratch_dir, dated_report_name("2026-03-02")), encoding="utf-8").read().splitlines()
    assert lines == ["Search Engine Domain\tSearch Keyword\tRevenue", 'a.com\t""\t7.50', "\\N\t\\N\t5.00"]
    found = sorted((r.run_date.day, r.search_engine_domain, r.search_keyword, r.revenue) for r in read_dated_reports(spark, scratch_dir).collect() if r.revenue != 5)
    assert found == [(1, "b.com", "y", 2.0), (2, "a.com", "", 7.5)]
    assert not [name for name in os.listdir(scratch_dir) if name.startswith("_staging")]
