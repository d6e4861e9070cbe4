"""Storage notifications to input paths and announced files (notices made up for the test)."""

import datetime as dt
import os

import pytest

from clickcredit.sources.backlog import load_backlog
from clickcredit.sources.hitlog import HIT_LOG_COLUMNS, MissingColumnsError, read_hit_log
from clickcredit.sources.notices import announced_files, delivery_audit, input_paths

SCHEMA = (
    "notice_id bigint, received_at timestamp, records array<struct<event_name string, "
    "event_time timestamp, bucket string, key string, size bigint>>"
)
T = dt.datetime(2026, 3, 5, 7, 9, 25)


def _rec(key, bucket="inbox-bucket", size=10):
    return ("ObjectCreated:Put", T, bucket, key, size)


@pytest.fixture(scope="module")
def notices(spark):
    rows = [
        (1, T, [_rec("feeds/collector%3D000/slice%3D1/hit_data.tsv")]),
        (2, T, [_rec("feeds/a+b.tsv.md5", size=None), _rec("feeds/a+b.tsv")]),  # checksum first
        (3, T, None),  # test notice
        (4, T, []),
        (5, T, [_rec("feeds/collector%3D000/slice%3D1/hit_data.tsv")]),  # repeats notice 1
        (6, T, [_rec(None)]),
        (7, T, [_rec("caf%C3%A9.tsv", bucket=None)]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_input_paths_use_the_first_record_as_given(notices):
    got = {r[0]: r[1] for r in input_paths(notices).collect()}
    assert got == {
        1: "s3://inbox-bucket/feeds/collector%3D000/slice%3D1/hit_data.tsv",
        2: "s3://inbox-bucket/feeds/a+b.tsv.md5",
        5: "s3://inbox-bucket/feeds/collector%3D000/slice%3D1/hit_data.tsv",
        6: None,
        7: None,
    }


def test_announced_files_are_decoded_and_distinct(notices):
    got = sorted(r[0] for r in announced_files(notices).collect())
    assert got == ["café.tsv", "feeds/a b.tsv.md5", "feeds/collector=000/slice=1/hit_data.tsv"]


def test_files_with_different_header_orders_are_read_by_name(spark, scratch_dir):
    cols = ["hit_id", "ip", "hit_time_gmt", "referrer", "event_list", "product_list"]
    for name, order in (("a.tsv", cols), ("b.tsv", list(reversed(cols)))):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as out:
            out.write("\t".join(order) + "\n" + "\t".join(order) + "\n")
    df = read_hit_log(spark, [os.path.join(scratch_dir, "a.tsv"), os.path.join(scratch_dir, "b.tsv")])
    assert [r.asDict() for r in df.collect()] == [{c: c for c in cols}] * 2


def test_delivery_audit_names_every_object_once(spark):
    rows = [
        (1, T, [_rec("a+b%2Fc.tsv"), _rec("a+b%2Fc.tsv"), _rec("x.md5")]),
        (2, T + dt.timedelta(hours=1), [_rec("x.md5"), _rec("a%20b/c.tsv"), None]),
        (3, T, [_rec(None), _rec("100%.tsv")]),  # a broken escape
        (4, T, [_rec("bad%FF+name")]),  # no UTF-8
        (5, T, None),
    ]
    hits = spark.createDataFrame([("a b/c.tsv",), ("a b/c.tsv",), ("never told.tsv",)], "feed_file string")
    found = {r[0]: (r[1], r[2], r[3] and r[3].hour, r[4]) for r in delivery_audit(spark.createDataFrame(rows, SCHEMA), hits).collect()}
    assert found == {
        "a b/c.tsv": (2, 1, 7, 2),
        "x.md5": (2, 1, 7, 0),
        "100%.tsv": (1, 0, 7, 0),
        "bad%FF+name": (1, 1, 7, 0),
        "never told.tsv": (0, 0, None, 1),
    }


def test_a_backlog_is_loaded_by_each_files_own_header(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(os.path.join(inbox, "deep"))
    files = {
        "1.tsv": ["ip\thit_time_gmt\treferrer\tevent_list\tproduct_list\thit_id", 'v\t1\t"a\tb ""c"""\t\t p \t7'],
        "deep/2.tsv": ["extra\tproduct_list\tevent_list\treferrer\thit_time_gmt\tip", "e\tp\t1\tr\t2\tw", "e\tp\t1\tr\t2\tw"],
        "3.tsv": ["ip\thit_time_gmt\treferrer\tevent_list\tproduct_list\thit_id"],
    }
    for name, lines in files.items():
        with open(os.path.join(inbox, name), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    table = load_backlog(spark, inbox, os.path.join(scratch_dir, "table"))
    assert table.columns == list(HIT_LOG_COLUMNS)
    found = sorted(map(tuple, table.select("hit_id", "ip", "hit_time_gmt", "referrer", "event_list", "product_list", "feed_file").collect()), key=str)
    assert found == [("7", "v", "1", 'a\tb "c"', None, " p ", None), *[(None, "w", "2", "r", "1", "p", None)] * 2]
    with open(os.path.join(inbox, "4.tsv"), "w", encoding="utf-8") as out:
        out.write("ip\treferrer\nv\tr\n")
    with pytest.raises(MissingColumnsError, match="hit_time_gmt, event_list, product_list"):
        load_backlog(spark, inbox, os.path.join(scratch_dir, "other"))
    assert not os.path.exists(os.path.join(scratch_dir, "other"))
