"""The arrival flow: each file attributed on its own, restarts add nothing twice."""

import os

import pytest

from clickcredit.streaming import arrivals
from clickcredit.streaming.arrivals import ArrivalTables, carried_history_reports, file_reports, ingested_hits, process_arrivals, running_totals
from tests.hit_cases import HIT_COLUMNS, TIMELINE
from clickcredit.sources.hitlog import HIT_LOG_COLUMNS


def _feed_file(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write("\t".join(HIT_LOG_COLUMNS) + "\n")
        for row in rows:
            values = dict(zip(HIT_COLUMNS, row))
            out.write("\t".join(values.get(c) or "" for c in HIT_LOG_COLUMNS) + "\n")


def _rows(hits, feed):
    return [(h, ip, t, ev, pl, ref, feed) for h, ip, t, ev, pl, ref, *_ in TIMELINE if h in hits]


def test_files_are_attributed_on_their_own_and_restarts_add_nothing(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    tables = ArrivalTables(os.path.join(scratch_dir, "state"))
    _feed_file(os.path.join(inbox, "a"), "hit_data.tsv", _rows({"s1"}, "feeds/a.tsv"))
    process_arrivals(spark, inbox, tables)
    _feed_file(os.path.join(inbox, "b"), "hit_data.tsv", _rows({"s2"}, "feeds/b.tsv"))
    process_arrivals(spark, inbox, tables)
    process_arrivals(spark, inbox, tables)  # nothing new: a restart adds no rows
    got = sorted(map(tuple, file_reports(spark, tables).collect()), key=str)
    assert got == sorted([("feeds/a.tsv", "bing.com", "seed trays", 0.0), ("feeds/b.tsv", None, None, 64.0)], key=str)
    assert ingested_hits(spark, tables).count() == 2
    assert sorted(os.listdir(tables.reports))[-2:] == ["source_file=feeds%2Fa.tsv", "source_file=feeds%2Fb.tsv"]
    totals = sorted(map(tuple, running_totals(spark, tables).collect()), key=str)
    assert totals == sorted([("bing.com", "seed trays", 0.0), (None, None, 64.0)], key=str)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("stopped_in", ["_report_files", "_carry_history"])
def test_a_stopped_pass_counts_nothing_twice(spark, scratch_dir, monkeypatch, stopped_in):
    inbox = os.path.join(scratch_dir, "inbox")
    tables = ArrivalTables(os.path.join(scratch_dir, "state"))
    _feed_file(os.path.join(inbox, "a"), "1.tsv", _rows({"s1", "s6"}, "feeds/slice=1/a.tsv"))
    process_arrivals(spark, inbox, tables)
    _feed_file(os.path.join(inbox, "b"), "2.tsv", _rows({"s2", "s8"}, "feeds/slice=2/b.tsv"))
    step = getattr(arrivals, stopped_in)

    def stop(*args, **kwargs):
        step(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(arrivals, stopped_in, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            process_arrivals(spark, inbox, tables)
    process_arrivals(spark, inbox, tables)
    first = [("feeds/slice=1/a.tsv", "bing.com", "seed trays", 0.0), ("feeds/slice=1/a.tsv", "yahoo.com", "hoe", 0.0)]
    assert _sorted(file_reports(spark, tables)) == sorted([*first, ("feeds/slice=2/b.tsv", None, None, 95.0)], key=str)
    assert _sorted(running_totals(spark, tables)) == sorted([("bing.com", "seed trays", 0.0), ("yahoo.com", "hoe", 0.0), (None, None, 95.0)], key=str)
    # The searches of the first file still count in the second.
    assert _sorted(carried_history_reports(spark, tables)) == sorted(
        [*first, ("feeds/slice=2/b.tsv", "bing.com", "seed trays", 64.0), ("feeds/slice=2/b.tsv", "yahoo.com", "hoe", 31.0)], key=str
    )


def test_history_outlives_many_passes(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(arrivals, "FULL_VERSIONS", 2)
    inbox = os.path.join(scratch_dir, "inbox")
    tables = ArrivalTables(os.path.join(scratch_dir, "state"))
    for number, hits in enumerate(({"s6"}, {"s1"}, {"s2"}, {"s4"}, {"s5"})):
        _feed_file(os.path.join(inbox, str(number)), "hits.tsv", _rows(hits, f"slice={number}"))
        process_arrivals(spark, inbox, tables)
    assert _sorted(carried_history_reports(spark, tables)) == [
        ("slice=0", "yahoo.com", "hoe", 0.0),
        ("slice=1", "bing.com", "seed trays", 0.0),
        ("slice=2", "bing.com", "seed trays", 64.0),
        ("slice=3", "yahoo.com", "twine", 0.0),
        ("slice=4", "yahoo.com", "twine", 8.0),
    ]


def test_a_second_delivery_of_a_file_is_added_to_its_report(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    tables = ArrivalTables(os.path.join(scratch_dir, "state"))
    _feed_file(os.path.join(inbox, "a"), "part_1.tsv", _rows({"s1"}, "007"))
    process_arrivals(spark, inbox, tables)
    assert list(map(tuple, file_reports(spark, tables).collect())) == [("007", "bing.com", "seed trays", 0.0)]
    _feed_file(os.path.join(inbox, "a"), "part_2.tsv", _rows({"s2"}, "007"))
    process_arrivals(spark, inbox, tables)
    assert list(map(tuple, file_reports(spark, tables).collect())) == [("007", "bing.com", "seed trays", 64.0)]
    assert [r.revenue for r in running_totals(spark, tables).collect()] == [64.0]


def test_watching_reports_files_as_they_arrive(spark, scratch_dir):
    import threading
    import time

    from clickcredit.streaming.arrivals import watch_arrivals

    inbox = os.path.join(scratch_dir, "inbox")
    tables = ArrivalTables(os.path.join(scratch_dir, "state"))
    _feed_file(os.path.join(inbox, "a"), "hit_data.tsv", _rows({"s1", "s2"}, "feeds/a.tsv"))

    def deliver_later():
        time.sleep(5)
        _feed_file(os.path.join(inbox, "b"), "hit_data.tsv", _rows({"s6"}, "feeds/b.tsv"))

    late = threading.Thread(target=deliver_later)
    late.start()
    watch_arrivals(spark, inbox, tables, poll_seconds=2, max_polls=12)
    late.join()
    got = sorted(map(tuple, file_reports(spark, tables).collect()), key=str)
    assert got == sorted([("feeds/a.tsv", "bing.com", "seed trays", 64.0), ("feeds/b.tsv", "yahoo.com", "hoe", 0.0)], key=str)


def test_malformed_purchase_price_fails_the_batch_and_commits_nothing(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    tables = ArrivalTables(os.path.join(scratch_dir, "state"))
    # A purchase whose price is not a number, made up for the test.
    bad = [("x1", "192.0.2.9", "1700000000", "1", "A;x;1;FREE;", "http://shop.example/", "feeds/bad.tsv")]
    _feed_file(os.path.join(inbox, "bad"), "hit_data.tsv", bad)
    with pytest.raises(Exception, match="malformed price"):
        process_arrivals(spark, inbox, tables)
    committed = [f for f in os.listdir(tables.hits) if not f.startswith(("_", "."))] if os.path.exists(tables.hits) else []
    assert committed == []


def test_a_report_is_one_file_however_many_tasks_made_it(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    tables = ArrivalTables(os.path.join(scratch_dir, "state"))
    # Searches made up for the test, enough to spread one file's report over several tasks.
    searches = [(f"x{i}", f"192.0.2.{i}", "1700000000", None, None, f"http://www.bing.com/?q=word{i}", "feeds/a.tsv") for i in range(60)]
    _feed_file(inbox, "a.tsv", searches)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        process_arrivals(spark, inbox, tables)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert file_reports(spark, tables).count() == 60
    assert len(file_reports(spark, tables).inputFiles()) == 1


def test_reports_are_opened_without_reading_one(spark, scratch_dir):
    tables = ArrivalTables(os.path.join(scratch_dir, "state"))
    report = os.path.join(tables.reports, "source_file=007")
    os.makedirs(report)
    with open(os.path.join(report, "report.parquet"), "w", encoding="utf-8") as out:
        out.write("not a table, made up for the test")
    assert file_reports(spark, tables).dtypes == [("source_file", "string"), ("search_engine_domain", "string"), ("search_keyword", "string"), ("revenue", "double")]


def test_some_files_of_the_hit_table_are_read_alone(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    tables = ArrivalTables(os.path.join(scratch_dir, "state"))
    _feed_file(inbox, "a.tsv", _rows({"s1"}, "feeds/a.tsv"))
    _feed_file(inbox, "b.tsv", _rows({"s2"}, "feeds/b.tsv"))
    process_arrivals(spark, inbox, tables)
    [name] = [n for n in os.listdir(os.path.join(tables.hits, "source_file=feeds%2Fb.tsv")) if n.endswith(".parquet")]
    assert [r.hit_id for r in ingested_hits(spark, tables, [name]).collect()] == ["s2"]
