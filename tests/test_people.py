"""People found through chains of cookies and accounts. All rows are made up for the tests."""

from clickcredit.operators.people import PERSON, people, revenue_and_reach, with_people
from clickcredit.plans.job import attributed_hits
from tests.hit_cases import hits_frame

SEEN = "hit_id string, cookie_id bigint, account_id bigint"


def test_chains_join_identifiers_of_one_person(spark):
    rows = [
        ("a", 1, None), ("b", 1, 7), ("c", 2, 7), ("d", 2, 8), ("e", None, 8),  # one chain
        ("f", 7, None), ("g", None, 1),  # equal numbers of the other kind
        ("h", None, None),
        ("i", -(2**63), 2**63 - 1), ("j", None, 2**63 - 1),
    ]
    found = {r.hit_id: r[PERSON] for r in people(spark.createDataFrame(rows, SEEN)).collect()}
    groups = {}
    for hit, person in found.items():
        groups.setdefault(person, set()).add(hit)
    assert sorted(map(sorted, groups.values())) == [["a", "b", "c", "d", "e"], ["f"], ["g"], ["i", "j"]]


def test_people_behind_one_address_keep_their_own_credit(spark):
    hits = hits_frame(spark, [
        ("a", "proxy", "1", None, None, "http://www.google.com/?q=pan", "f"),
        ("b", "proxy", "2", None, None, "http://www.bing.com/?q=lid", "f"),
        ("c", "home", "3", "1", "A;x;1;5;", None, "f"),  # the first person, elsewhere
        ("d", "proxy", "4", "1", "A;x;1;7;", None, "f"),  # nobody known
        ("e", None, "5", "1", "A;x;1;2;", None, "f"),
        ("e", None, "5", "1", "A;x;1;2;", None, "f"),
    ])
    seen = spark.createDataFrame([("a", 1, 5), ("b", 2, None), ("c", 3, 5), ("elsewhere", 4, None)], SEEN)
    report = revenue_and_reach(attributed_hits(with_people(hits, seen), scope=(PERSON,)))
    assert sorted(map(tuple, report.collect()), key=str) == [("bing.com", "lid", 1, 0.0), ("google.com", "pan", 1, 5.0), (None, None, 2, 11.0)]


def test_nobody_known(spark):
    assert people(spark.createDataFrame([], SEEN)).count() == 0
