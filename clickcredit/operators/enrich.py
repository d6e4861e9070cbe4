"""Per-hit derived columns: the job's first stage.

Each function takes a DataFrame of hits (string columns as read from the
feed) and adds columns computed by the shared expressions in
:mod:`clickcredit.functions.expressions`. They are plain projections: no
shuffle, no Python, and Catalyst prunes whatever a later step does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions import expressions as X
from clickcredit.functions.catalog import DEFAULT_CATALOG, EngineCatalog

# Columns of the hit log that the report reads; all others are carried along
# untouched or pruned.
USED_COLUMNS = ("ip", "hit_time_gmt", "referrer", "event_list", "product_list")

def with_search_fields(
    df: DataFrame,
    catalog: EngineCatalog = DEFAULT_CATALOG,
    *,
    engine: str | None = "engine",
    keyword: str | None = "keyword",
    site_keyword: str | None = None,
    referrer: str = "referrer",
) -> DataFrame:
    """Add the hit's own search engine, keyword and/or on-site keyword.

    Intermediate columns (lower-cased body, query text, per-prefix matches)
    are computed once per hit and shared by the three outputs.
    """
    steps = X.search_field_steps(referrer, catalog)
    outputs = X.search_field_outputs(catalog)
    out = df
    for name, sql in steps:
        out = out.withColumn(name, X.col(sql))
    for wanted, name in (("engine", engine), ("keyword", keyword), ("site_keyword", site_keyword)):
        if name:
            out = out.withColumn(name, X.col(outputs[wanted]))
    return out.drop(*[name for name, _ in steps])


def with_search_engine(df: DataFrame, catalog: EngineCatalog = DEFAULT_CATALOG, out: str = "engine") -> DataFrame:
    """Add the referring search engine (``google.com``, ...), or NULL."""
    return df.withColumn(out, X.col(X.search_engine("referrer", catalog)))


def with_search_keyword(df: DataFrame, catalog: EngineCatalog = DEFAULT_CATALOG, out: str = "keyword") -> DataFrame:
    """Add the search keyword: the engine's own parameter, else ``k=``."""
    return with_search_fields(df, catalog, engine=None, keyword=out)


def with_site_keyword(df: DataFrame, catalog: EngineCatalog = DEFAULT_CATALOG, out: str = "site_keyword") -> DataFrame:
    """Add the on-site search words, set only when no engine parameter matched."""
    return with_search_fields(df, catalog, engine=None, keyword=None, site_keyword=out)


def with_purchase_flag(df: DataFrame, out: str = "is_purchase") -> DataFrame:
    """Add 1 for purchase hits (event code ``1``), else 0."""
    return df.withColumn(out, X.col(X.purchase_flag("event_list")))


def with_product_price(df: DataFrame, price: str = "price", valid: str = "is_valid") -> DataFrame:
    """Add the first product's price and whether the price field is a number."""
    return df.withColumn(price, X.col(X.product_price("product_list"))).withColumn(
        valid, X.col(X.price_is_valid("product_list"))
    )


def with_purchase_revenue(df: DataFrame, out: str = "revenue") -> DataFrame:
    """Add revenue counted on purchase hits only (0 elsewhere).

    A purchase hit whose price is not a number fails the query.
    """
    return df.withColumn(out, X.col(X.purchase_revenue("event_list", "product_list")))


def with_product_fields(df: DataFrame, out: str = "product_array") -> DataFrame:
    """Add the product list split on ``;`` with empty fields kept."""
    return df.withColumn(out, X.col(X.product_fields("product_list")))


def with_clean_referrer(df: DataFrame, out: str = "referral_cleaned") -> DataFrame:
    """Add the display form of the referrer (scheme cut off, space-trimmed)."""
    return df.withColumn(out, X.col(X.clean_referrer("referrer")))


def product_field_rows(df: DataFrame, key: str = "hit_id") -> DataFrame:
    """One row per ``;``-field of each non-NULL product list: key, pos, field."""
    return df.select(key, F.posexplode(X.col(X.product_fields("product_list"))).alias("pos", "field"))


def referrer_param_rows(df: DataFrame, key: str = "hit_id") -> DataFrame:
    """One row per query parameter of each referrer, in order: key, pos, param."""
    return df.select(key, F.posexplode(X.col(X.referrer_params("referrer"))).alias("pos", "param"))


def with_revenue_of_flag(df: DataFrame, out: str = "revenue", flag: str = "is_purchase") -> DataFrame:
    """Add purchase revenue from an existing purchase-flag column."""
    return df.withColumn(out, X.col(X.revenue_of_flag(flag, "product_list")))


def parse_search_and_revenue(catalog: EngineCatalog = DEFAULT_CATALOG):
    """Parser for hits that already carry ``is_purchase``: adds engine,
    keyword and revenue. Used on the reduce side of the attribution shuffle."""

    def parse(df: DataFrame) -> DataFrame:
        return with_revenue_of_flag(with_search_fields(df, catalog))

    return parse


def search_hits(df: DataFrame, catalog: EngineCatalog = DEFAULT_CATALOG) -> DataFrame:
    """The columns attribution needs: own engine, keyword, purchase flag and revenue."""
    out = with_search_fields(df, catalog)
    out = with_purchase_flag(out)
    return with_purchase_revenue(out)


ENRICHED_COLUMNS = (
    "hit_id",
    "ip",
    "hit_time_gmt",
    "referrer",
    "product_list",
    "product_array",
    "referral_cleaned",
    "final_referral",
    "keyword",
    "total_revenue",
)


def enrich_hits(df: DataFrame, catalog: EngineCatalog = DEFAULT_CATALOG, extra: tuple[str, ...] = ()) -> DataFrame:
    """The job's first stage: every hit with its product fields, cleaned
    referrer, engine (``final_referral``), keyword and purchase revenue
    (``total_revenue``). Rows are neither dropped nor reordered."""
    out = with_search_fields(df, catalog, engine="final_referral", keyword="keyword")
    out = with_product_fields(out)
    out = with_clean_referrer(out)
    out = with_purchase_revenue(out, out="total_revenue")
    return out.select(*ENRICHED_COLUMNS, *extra)
