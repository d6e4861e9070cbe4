"""Per-hit parsers on hand-made column cases, through DataFrame operators
and through the session SQL functions."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from clickcredit.functions import expressions as X
from clickcredit.functions.catalog import EngineCatalog
from clickcredit.functions.sql_functions import register_functions
from clickcredit.operators import enrich

# referrer -> (engine, keyword, on-site keyword)
REFERRERS = [
    ("    ", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
    ("www.google.com/search?q=x", None, None, None),
    ("https://WWW.GOOGLE.CO.UK/search?oq=no&q=TV", "google.com", "tv", None),
    ("http://google/search?q=x", None, None, None),
    ("http://notgoogle.com/?q=x", None, None, None),
    ("http://shop.example/a.bing.html?q=x", "bing.com", "x", None),
    ("http://r.example/?u=http://www.google.com/?q=x", None, None, None),
    ("http://www.google.com/", "google.com", None, None),
    ("http://www.google.com/?q=&k=later", "google.com", "", None),
    ("http://www.google.com/?q=a&q=b", "google.com", "a", None),
    ("http://www.google.com/?Q=a", "google.com", None, None),
    ("http://www.google.com/?q=C%2B%2B+Book", "google.com", "c%2b%2b book", None),
    ("http://www.google.com/?q=a#top", "google.com", "a#top", None),
    ("http://www.google.com/?q=why?now", "google.com", "why", None),
    ("http://www.google.com/?q=+a+", "google.com", " a ", None),
    ("http://www.google.com/?q=a b", "google.com", "a b", None),
    ("http://search.yahoo.com/?q=x", "yahoo.com", None, None),
    ("http://shop.example/search/?k=Teapot+Saucer", None, "teapot saucer", "teapot saucer"),
    ("http://www.bing.com/?k=second&q=first", "bing.com", "first", None),
    ("http://www.bing.com/?k=only", "bing.com", "only", "only"),
    ("http://yahoo.google.com/?q=g", "yahoo.com", "g", None),
    ("http://yahoo.google.com/?q=g&p=y", "yahoo.com", "y", None),
    ("http://www.google.com/?K=no&k=yes", "google.com", "yes", "yes"),
    ("android-app://com.google.android.gm/?q=x", "google.com", "x", None),
    ("http://bing.google.yahoo.example/?p=P&q=Q", "bing.com", "q", None),
    ("http://www.google.com/?q=Ünïcode+Straße", "google.com", "ünïcode straße", None),
    ("http://www.google.com/?&q=a&", "google.com", "a", None),
    ("http://www.google.com/path.yahoo/?p=y&q=g", "google.com", "g", None),
    ("http://www.google.com/?k=a&k=b", "google.com", "a", "a"),
]


@pytest.fixture(scope="module")
def referrers(spark):
    rows = [(i, r[0]) for i, r in enumerate(REFERRERS)]
    return spark.createDataFrame(rows, "i int, referrer string")


def test_engine_keyword_and_site_keyword(referrers):
    out = enrich.with_search_fields(referrers, site_keyword="site_keyword").orderBy("i").collect()
    for row, (ref, engine, keyword, site) in zip(out, REFERRERS):
        assert (row["engine"], row["keyword"], row["site_keyword"]) == (engine, keyword, site), ref


def test_single_column_operators_agree(referrers):
    out = enrich.with_site_keyword(enrich.with_search_keyword(enrich.with_search_engine(referrers)))
    for row, (ref, engine, keyword, site) in zip(out.orderBy("i").collect(), REFERRERS):
        assert (row["engine"], row["keyword"], row["site_keyword"]) == (engine, keyword, site), ref


def test_sql_functions_match_operators(spark, referrers):
    register_functions(spark)
    referrers.createOrReplaceTempView("referrer_cases")
    out = spark.sql(
        "SELECT i, gen_searchengine_udf(referrer) AS engine, generate_keyword_udf(referrer) AS keyword "
        "FROM referrer_cases ORDER BY i"
    ).collect()
    for row, (ref, engine, keyword, _) in zip(out, REFERRERS):
        assert (row["engine"], row["keyword"]) == (engine, keyword), ref


def test_sql_functions_feed_a_window(spark):
    register_functions(spark)
    rows = [("a", 1, "http://www.google.com/?q=x"), ("a", 2, "http://shop.example/"), ("a", 3, "http://www.bing.com/")]
    spark.createDataFrame(rows, "ip string, t int, referrer string").createOrReplaceTempView("window_cases")
    out = spark.sql(
        "SELECT t, last_value(gen_searchengine_udf(referrer), true) OVER (PARTITION BY ip ORDER BY t) AS e "
        "FROM window_cases ORDER BY t"
    ).collect()
    assert [r["e"] for r in out] == ["google.com", "google.com", "bing.com"]


PRODUCTS = [
    ("A;x;1;12.345;", None, False),
    ("A;x;1;1e3;", None, False),
    ("A;x;1;-0.5;", Decimal("-0.50"), True),
    (" ", Decimal("0.00"), True),
    (None, Decimal("0.00"), True),
    ("A;x;1", Decimal("0.00"), True),
    ("A;x;1; ;", Decimal("0.00"), True),
    ("A;x;3; 70 ", Decimal("70.00"), True),
    ("A;x;1;-20;", Decimal("-20.00"), True),
    ("A;x;1;100;,B;y;1;50;", Decimal("100.00"), True),
    ("A;x;1;19.99;", Decimal("19.99"), True),
    ("A;x;1;abc;", None, False),
    ("A;x;1;100,B;y;1;50", None, False),
    ("A;x;1;FREE", None, False),
    ("A;x;1;12.99 EUR;", None, False),
    ("", Decimal("0.00"), True),
]


def test_product_price(spark):
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PRODUCTS)], "i int, product_list string")
    out = enrich.with_product_price(df).orderBy("i").collect()
    for row, (products, price, valid) in zip(out, PRODUCTS):
        assert (row["price"], row["is_valid"]) == (price, valid), products


EVENTS = [("1", 1), ("2,1,200", 1), ("1,1", 1), ("10,11,21", 0), ("2, 1", 0), ("1 ", 0), ("01", 0), ("", 0), (None, 0)]


def test_purchase_flag(spark):
    df = spark.createDataFrame([(i, e[0]) for i, e in enumerate(EVENTS)], "i int, event_list string")
    out = enrich.with_purchase_flag(df).orderBy("i").collect()
    assert [r["is_purchase"] for r in out] == [e[1] for e in EVENTS]


def test_revenue_only_on_purchases_and_bad_price_ignored_elsewhere(spark):
    rows = [("2", "A;x;1;FREE"), ("1", "A;x;1;12.50;"), (None, "A;x;1;abc;"), ("1", None)]
    df = spark.createDataFrame(rows, "event_list string, product_list string")
    out = [r["revenue"] for r in enrich.with_purchase_revenue(df).collect()]
    assert out == [Decimal("0.00"), Decimal("12.50"), Decimal("0.00"), Decimal("0.00")]


@pytest.mark.parametrize("products", ["A;x;1;abc;", "A;x;1;100,B;y;1;50"])
def test_purchase_with_malformed_price_fails(spark, products):
    df = spark.createDataFrame([("1", products)], "event_list string, product_list string")
    with pytest.raises(PySparkException, match="malformed price"):
        enrich.with_purchase_revenue(df).collect()


def test_product_fields_keep_empty_fields(spark):
    rows = [("h1", "A;x;1;250;"), ("h2", ""), ("h3", None), ("h4", "A;;B")]
    df = spark.createDataFrame(rows, "hit_id string, product_list string")
    out = sorted(tuple(r) for r in enrich.product_field_rows(df).collect())
    assert out == [
        ("h1", 0, "A"), ("h1", 1, "x"), ("h1", 2, "1"), ("h1", 3, "250"), ("h1", 4, ""),
        ("h2", 0, ""),
        ("h4", 0, "A"), ("h4", 1, ""), ("h4", 2, "B"),
    ]


def test_referrer_params(spark):
    rows = [("h1", "http://g.example/?a=1&&b=2#f"), ("h2", "http://g.example/"), ("h3", "no-scheme?x=1"),
            ("h4", "http://g.example/?x=1?y=2&z")]
    df = spark.createDataFrame(rows, "hit_id string, referrer string")
    out = sorted(tuple(r) for r in enrich.referrer_param_rows(df).collect())
    assert out == [("h1", 0, "a=1"), ("h1", 1, ""), ("h1", 2, "b=2#f"), ("h4", 0, "x=1")]


CLEAN = [
    ("http://www.google.com/search?q=x", "www.google.com/search?q=x"),
    ("https://a.example//b", "a.exampl"),  # the character before a doubled slash is part of the cut
    ("http:///x", "/x"),
    ("//only", None),
    ("//a//b", "b"),
    ("a//b//c", ""),
    ("plain text", None),
    ("http://  spaced  ", "spaced"),
    (None, None),
]


def test_clean_referrer(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEAN)], "i int, referrer string")
    out = enrich.with_clean_referrer(df).orderBy("i").collect()
    assert [r["referral_cleaned"] for r in out] == [c[1] for c in CLEAN]


def test_hit_time_and_day(spark):
    rows = [("1772624606",), ("2026-03-04T12:43:26Z",), ("1772624606123",), (None,), ("999",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(X.col(X.hit_time_number("t")).alias("n"), X.col(X.epoch_day("t")).alias("d")).collect()
    assert [r["n"] for r in out] == [1772624606, None, 1772624606123, None, 999]
    assert [str(r["d"]) if r["d"] else None for r in out] == ["2026-03-04", None, None, None, "1970-01-01"]


def test_table_catalogue_adds_engines(spark):
    table = spark.createDataFrame(
        [("google", "q="), ("bing", "q="), ("yahoo", "p="), ("seekly", "text="), ("askjet", "wd=")],
        "engine string, keyword_param string",
    )
    catalog = EngineCatalog.from_table(table)
    rows = [(0, "https://www.seekly.example/s?text=Red+Mug"), (1, "https://askjet.example/?wd=tea&q=x"),
            (2, "https://www.google.com/?q=a")]
    df = spark.createDataFrame(rows, "i int, referrer string")
    out = enrich.with_search_fields(df, catalog).orderBy("i").collect()
    assert [(r["engine"], r["keyword"]) for r in out] == [
        ("seekly.com", "red mug"), ("askjet.com", "tea"), ("google.com", "a")
    ]


def test_catalogues_of_any_size_and_spelling(spark):
    hits = [(0, "http://www.Süche.example/?find:jug&w=Cup"), (1, "http://e12000.example/?w=pan"), (2, "http://a+b.example/?w=lid"),
            (3, "http://shop.example/?k=pot"), (4, None)]
    df = spark.createDataFrame(hits, "i int, referrer string")

    def found(engines):
        catalog = EngineCatalog.from_table(spark.createDataFrame(engines, "engine string, keyword_param string"))
        return [(r["engine"], r["keyword"]) for r in enrich.with_search_fields(df, catalog).orderBy("i").collect()]

    assert found([]) == [(None, None), (None, None), (None, None), (None, "pot"), (None, None)]
    many = [(f"e{i}", "w=") for i in range(12_001)]
    assert found([("süche", "w="), ("a+b", "w="), ("a+b", "w="), *many]) == [
        ("süche.com", "cup"), ("e12000.com", "pan"), ("a+b.com", "lid"), (None, "pot"), (None, None)
    ]
    assert found([("SÜCHE", "find:")])[0] == ("süche.com", "find:jug")


def test_search_phrase_folds_spellings(spark):
    rows = [("monitor stand",), ("monitor%20stand",), ("  monitor   stand ",), ("MONITOR STAND",),
            ("caf%C3%A9 backpack",), ("bad%zzescape",), (None,)]
    df = spark.createDataFrame(rows, "kw string")
    out = [r[0] for r in df.select(X.col(X.search_phrase("kw"))).collect()]
    assert out == ["monitor stand"] * 4 + ["café backpack", "bad%zzescape", None]
