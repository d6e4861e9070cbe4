"""Late hits per feed file, on hand-made rows."""

from datetime import datetime, timezone

from clickcredit.plans.feed_queries import late_hits_by_file
from tests.hit_cases import hits_frame


def _time(*parts):
    return str(int(datetime(*parts, tzinfo=timezone.utc).timestamp()))


def test_late_hits_move_revenue_between_files(spark, scratch_dir):
    first, second, third = (f"in/slice=2026030{day}-0030/x.tsv" for day in (1, 2, 3))
    other = "out/slice=20260301-0000/x.tsv"
    sale = "A;x;1;{};"
    rows = [
        ("a", "v", _time(2026, 3, 1, 12), "1", sale.format(5), None, first),
        ("b", "v", _time(2026, 3, 2, 0, 29, 59), "1", sale.format("0.10"), None, third),  # at home in the first file
        ("c", "v", _time(2026, 3, 2, 0, 30), "1", sale.format("0.20"), None, third),  # at home in the second
        ("d", "v", _time(2026, 2, 1), "1", sale.format(7), None, second),  # older than every file
        ("e", "v", "2026-02-01T00:00:00Z", "1", sale.format(9), None, second),  # time unknown
        ("f", "v", "1", "1", sale.format(3), None, None),
        ("g", "v", "1", "1", sale.format(3), None, "in/slice=20261301-0000/x.tsv"),  # no such month
        ("h", "v", _time(2026, 3, 1), "2", sale.format(3), None, other),
    ]
    hits_frame(spark, rows).write.parquet(f"{scratch_dir}/hits.parquet")
    found = {r["feed_file"]: tuple(r)[2:] for r in late_hits_by_file(spark, scratch_dir).collect()}
    assert found == {
        first: (1, 0, 0.0, 0.1),
        second: (2, 1, 7.0, 0.2),
        third: (2, 2, 0.3, 0.0),
        other: (1, 0, 0.0, 0.0),
        None: (1, 0, 0.0, 0.0),
        "in/slice=20261301-0000/x.tsv": (1, 0, 0.0, 0.0),
    }
