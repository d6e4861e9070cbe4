"""The lasting hit history: each hit once, on its own day. All rows are made up for the tests."""

import os

from clickcredit.sources.hitlog import HIT_LOG_COLUMNS
from clickcredit.streaming.history import HistoryTables, _copies, add_arrived_hits, history, load_arrivals, untimed_hits


def _deliver(inbox, name, hits):
    os.makedirs(inbox, exist_ok=True)
    with open(os.path.join(inbox, name), "w", encoding="utf-8") as out:
        out.write("\t".join(HIT_LOG_COLUMNS) + "\n")
        for hit_id, time in hits:
            row = dict.fromkeys(HIT_LOG_COLUMNS, "") | {"hit_id": hit_id, "hit_time_gmt": time, "feed_file": "feed"}
            out.write("\t".join(row.values()) + "\n")


def _days(spark, tables):
    return sorted((r.hit_id, str(r.hit_day), r.hit_time.microsecond) for r in history(spark, tables).collect())


def test_each_hit_is_kept_once_under_its_own_day(spark, scratch_dir):
    inbox, tables = os.path.join(scratch_dir, "inbox"), HistoryTables(os.path.join(scratch_dir, "state"))
    _deliver(inbox, "1.tsv", [("a", "1772323200"), ("a", "1772323200"), ("b", "1772323200250"), ("c", "2026-03-02T23:59:59Z"), ("d", "soon"), ("d", "soon")])
    assert load_arrivals(spark, inbox, tables) > 0
    first = [("a", "2026-03-01", 0), ("b", "2026-03-01", 250_000), ("c", "2026-03-02", 0)]
    assert _days(spark, tables) == first
    assert load_arrivals(spark, inbox, tables) == 0

    # Old hits again, a late one, and times that only look readable.
    odd = [("f", "2026-02-30T00:00:00Z"), ("g", "٣"), ("h", "17723232001"), ("i", ""), ("j", "-5"), ("d", "soon")]
    _deliver(inbox, "2.tsv", [("c", "2026-03-02T23:59:59Z"), ("e", "0"), *odd])
    assert load_arrivals(spark, inbox, tables) > 0
    assert _days(spark, tables) == [*first, ("e", "1970-01-01", 0)]
    assert sorted(r.hit_id for r in untimed_hits(spark, tables).collect()) == ["d", "f", "g", "h", "i", "j"]


def test_a_load_that_stopped_before_its_end_runs_again(spark, scratch_dir):
    inbox, tables = os.path.join(scratch_dir, "inbox"), HistoryTables(os.path.join(scratch_dir, "state"))
    _deliver(inbox, "1.tsv", [("a", "1772323200"), ("b", "1772409600"), ("c", "")])
    load_arrivals(spark, inbox, tables)
    # As if the hits had been added, but the list of loaded files not yet written.
    os.rename(tables.loaded, os.path.join(scratch_dir, "aside"))
    assert add_arrived_hits(spark, tables) > 0
    assert [r[0] for r in _days(spark, tables)] == ["a", "b"] and untimed_hits(spark, tables).count() == 1


def test_only_the_names_of_hits_are_compared_to_find_copies(spark):
    hits = spark.createDataFrame([("a", "1.parquet", 0, "x"), ("a", "1.parquet", 5, "x"), ("b", "2.parquet", 0, "x"), ("c", "2.parquet", 1, "x")], "hit_id string, file string, row long, referrer string")
    held = spark.createDataFrame([("b",), ("z",)], "hit_id string")
    assert sorted(map(tuple, _copies(hits, held).collect())) == [("1.parquet", 5), ("2.parquet", 0)]
