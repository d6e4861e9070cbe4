"""The referrer parsers against a direct Python reading of the rules, on
random referrers assembled from URL fragments (all made up for the test)."""

import random
import re

from clickcredit.operators import enrich

ENGINES = {"google": "q=", "bing": "q=", "yahoo": "p="}
PIECES = ["http", "https", "://", "www", ".", "google", "GOOGLE", "Bing", "yahoo", "com", "co", "uk", "/",
          "//", "?", "&", "q=", "p=", "k=", "Q=", "oq=", "x", "Tea", "+", " ", "#", "=", "%2B", "é", "a.b"]


def _engine_and_keyword(ref):
    if ref is None or "://" not in ref:
        return None, None
    body = ref.split("://")[1]
    pieces = [p for p in body.lower().split(".") if p in ENGINES]
    engine = pieces[0] + ".com" if pieces else None
    if "?" not in body:
        return engine, None
    params = body.split("?")[1].split("&")
    chosen = None
    for piece in pieces:
        chosen = next((x for x in params if x.startswith(ENGINES[piece])), None)
        if chosen is not None:
            break
    if chosen is None:
        chosen = next((x for x in params if x.startswith("k=")), None)
    if chosen is None:
        return engine, None
    return engine, chosen[chosen.index("=") + 1:].lower().replace("+", " ")


def _clean(ref):
    if ref is None:
        return None
    parts = re.split(r"(?s).//", ref)
    return parts[1].strip(" ") if len(parts) > 1 else None


def _referrers(n, seed):
    rnd = random.Random(seed)
    refs = [None, "", "   "]
    for _ in range(n):
        refs.append("".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 14))))
    return refs


def test_parsers_match_direct_reading(spark):
    refs = _referrers(4000, 5)
    df = spark.createDataFrame(list(enumerate(refs)), "i int, referrer string")
    out = enrich.with_clean_referrer(enrich.with_search_fields(df)).orderBy("i").collect()
    for row, ref in zip(out, refs):
        assert (row["engine"], row["keyword"]) == _engine_and_keyword(ref), ref
        assert row["referral_cleaned"] == _clean(ref), ref
