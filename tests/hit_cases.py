"""Hand-made hit rows shared by the tests (all invented for the tests)."""

HIT_COLUMNS = ("hit_id", "ip", "hit_time_gmt", "event_list", "product_list", "referrer", "feed_file")

# A garden shop's season: per hit, what it is credited to and the revenue it carries.
TIMELINE = [
    # hit, visitor, time, events, products, referrer, last engine, last keyword, revenue
    ("s1", "198.51.100.7", "1764000000", "12", None, "https://www.bing.com/search?form=x&q=Seed+Trays", "bing.com", "seed trays", 0),
    ("s2", "198.51.100.7", "1764000400", "1,12", "Beds;tray;4;64;", None, "bing.com", "seed trays", 64),
    # A season later the same search still counts.
    ("s3", "198.51.100.7", "1781000000", "1", "Beds;soil;1;12.50;", "http://garden.example/basket", "bing.com", "seed trays", 12.5),
    # A search in the shop names no engine, and later ones replace both values on their own.
    ("s4", "198.51.100.8", "1764000100", None, None, "http://garden.example/find?k=Twine", None, "twine", 0),
    ("s5", "198.51.100.8", "1764000200", "1", "Tools;twine;2;8;", "http://garden.example/basket", None, "twine", 8),
    ("s6", "198.51.100.8", "1764000300", "12", None, "https://de.search.yahoo.com/web?p=hoe", "yahoo.com", "hoe", 0),
    ("s7", "198.51.100.8", "1764000500", "12", None, "https://google.com/", "google.com", "hoe", 0),
    ("s8", "198.51.100.8", "1764000600", "1", "Tools;hoe;1;31;", "http://garden.example/basket", "google.com", "hoe", 31),
    ("s9", None, "1764000000", "1", "Beds;peat;1;5;", None, None, None, 5),
    # A purchase that comes straight from a search, then a search without words.
    ("s10", "198.51.100.9", "1764000000", "1", "Tools;rake;1;77;", "https://google.com/url?q=RAKE", "google.com", "rake", 77),
    ("s11", "198.51.100.9", "1764000001", None, None, "https://google.com/url?q=", "google.com", "", 0),
    ("s12", "198.51.100.9", "1764000002", "1", "Tools;glove;1;9;", "http://garden.example/basket", "google.com", "", 9),
]

# The ranked report of TIMELINE: engine, keyword, revenue.
TIMELINE_REPORT = [
    ("google.com", "rake", 77.0),
    ("bing.com", "seed trays", 76.5),
    ("google.com", "hoe", 31.0),
    ("google.com", "", 9.0),
    (None, "twine", 8.0),
    (None, None, 5.0),
    ("yahoo.com", "hoe", 0.0),
]


def timeline_rows(feed_file="feed/a.tsv"):
    return [(h, ip, t, ev, pl, ref, feed_file) for h, ip, t, ev, pl, ref, *_ in TIMELINE]


def hits_frame(spark, rows):
    schema = ", ".join(f"{c} string" for c in HIT_COLUMNS)
    return spark.createDataFrame(rows, schema)
