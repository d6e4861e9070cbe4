"""Per-hit and per-visitor queries over the hit-log table.

Each query takes a session and the folder holding the tables
(``<data_dir>/hits.parquet`` ...) and returns a DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.operators import enrich
from clickcredit.operators.enrich import enrich_hits
from clickcredit.plans.job import attributed_hits as attribute_hits
from clickcredit.sources.hitlog import read_hits


def hit_search_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's referring search engine: google.com, bing.com, yahoo.com or NULL."""
    return enrich.with_search_engine(read_hits(spark, data_dir)).select("hit_id", "engine")


def hit_search_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's search keyword: the engine's own parameter, else ``k=``."""
    return enrich.with_search_keyword(read_hits(spark, data_dir)).select("hit_id", "keyword")


def hit_site_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-site search words of hits whose referrer has no engine parameter."""
    return enrich.with_site_keyword(read_hits(spark, data_dir)).select("hit_id", "site_keyword")


def hit_purchase_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for purchase hits (event code 1), else 0."""
    return enrich.with_purchase_flag(read_hits(spark, data_dir)).select("hit_id", "is_purchase")


def hit_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """First product's price per hit and whether the price field is a number."""
    return enrich.with_product_price(read_hits(spark, data_dir)).select("hit_id", "price", "is_valid")


def hit_purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue counted on purchase hits only; fails on a purchase with a bad price."""
    out = enrich.with_purchase_revenue(enrich.with_purchase_flag(read_hits(spark, data_dir)))
    return out.select("hit_id", "is_purchase", "revenue")


def hit_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``;``-field of each product list, with its position."""
    out = enrich.product_field_rows(read_hits(spark, data_dir))
    return out.select("hit_id", F.col("pos").cast("int"), "field")


def hit_clean_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display form of each referrer (scheme cut off, trimmed)."""
    return enrich.with_clean_referrer(read_hits(spark, data_dir)).select("hit_id", "referral_cleaned")


def hit_referrer_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per query parameter of each referrer, in order."""
    out = enrich.referrer_param_rows(read_hits(spark, data_dir))
    return out.select("hit_id", F.col("pos").cast("int"), "param")


def enriched_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's first stage for every hit."""
    return enrich_hits(read_hits(spark, data_dir))


def last_touch_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's visitor's most recent engine up to and including the hit."""
    out = attribute_hits(read_hits(spark, data_dir), keep=("hit_id",))
    return out.select("hit_id", "ip", "hit_time_gmt", "last_engine")


def last_touch_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's visitor's most recent keyword, carried independently of the engine."""
    out = attribute_hits(read_hits(spark, data_dir), keep=("hit_id",))
    return out.select("hit_id", "ip", "hit_time_gmt", "last_keyword")


def attributed_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's second stage: own engine and revenue plus last-touch values."""
    out = attribute_hits(read_hits(spark, data_dir), keep=("hit_id",))
    return out.select(
        "hit_id",
        "ip",
        "hit_time_gmt",
        "referrer",
        F.col("engine").alias("final_referral"),
        F.col("revenue").alias("total_revenue"),
        F.col("last_engine").alias("last_final_referral"),
        "last_keyword",
    )


def attributed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase hits with their revenue and the engine and keyword credited."""
    out = attribute_hits(read_hits(spark, data_dir), keep=("hit_id", "feed_file"))
    return out.filter(F.col("is_purchase") == 1).select(
        "hit_id", "ip", "hit_time_gmt", "feed_file", "revenue", "last_engine", "last_keyword"
    )


def visitor_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched hits in visitor timelines (by address, then hit order) with
    ``seq`` = 1 + the number of the visitor's earlier hits."""
    timeline = attribute_hits(read_hits(spark, data_dir), keep=("hit_id",), seq="seq")
    return timeline.orderBy(
        F.col("ip").asc_nulls_first(), F.col("seq"), F.col("hit_id")
    ).select(
        "hit_id",
        "ip",
        "hit_time_gmt",
        "seq",
        F.col("engine").alias("final_referral"),
        "keyword",
        F.col("revenue").alias("total_revenue"),
    )


# DuckDB statement of the per-hit rules over a view ``hits``. ``{catalog}``
# is a query giving the engine names and a name -> prefix map.
BUILTIN_CATALOG_SQL = (
    "SELECT ['bing', 'google', 'yahoo'] AS names, "
    "MAP(['bing', 'google', 'yahoo'], ['q=', 'q=', 'p=']) AS prefixes"
)
TABLE_CATALOG_SQL = (
    "SELECT list(lower(engine)) AS names, map(list(lower(engine)), list(keyword_param)) AS prefixes "
    "FROM engine_params"
)
PARSED_HITS_SQL_TEMPLATE = """
WITH cat AS ({catalog}),
base AS (
  SELECT h.*, string_split(h.referrer, '://')[2] AS body, cat.names, cat.prefixes
  FROM hits h CROSS JOIN cat
),
pieces AS (
  SELECT *,
    list_filter(string_split(lower(body), '.'), lambda t: list_contains(names, t)) AS eng,
    string_split(string_split(body, '?')[2], '&') AS params,
    string_split(product_list, ';')[4] AS price_field
  FROM base
),
pairs AS (
  SELECT *,
    flatten(list_transform(eng, lambda e: list_filter(params, lambda x: starts_with(x, prefixes[e]))))[1] AS engine_pair,
    list_filter(params, lambda x: starts_with(x, 'k='))[1] AS site_pair
  FROM pieces
),
parsed AS (
  SELECT *,
    eng[1] || '.com' AS engine,
    replace(lower(substr(coalesce(engine_pair, site_pair), instr(coalesce(engine_pair, site_pair), '=') + 1)), '+', ' ') AS keyword,
    CASE WHEN engine_pair IS NULL
         THEN replace(lower(substr(site_pair, instr(site_pair, '=') + 1)), '+', ' ') END AS site_keyword,
    CAST(coalesce(list_contains(string_split(event_list, ','), '1'), false) AS INTEGER) AS is_purchase,
    CASE WHEN price_field IS NULL OR trim(price_field) = '' THEN CAST(0 AS DECIMAL(18,2))
         ELSE TRY_CAST(trim(price_field) AS DECIMAL(18,2)) END AS price,
    (price_field IS NULL OR trim(price_field) = '' OR TRY_CAST(trim(price_field) AS DECIMAL(18,2)) IS NOT NULL) AS is_valid,
    TRY_CAST(hit_time_gmt AS BIGINT) AS t_num
  FROM pairs
),
revenue AS (
  SELECT *, CASE WHEN is_purchase = 1 THEN price ELSE CAST(0 AS DECIMAL(18,2)) END AS revenue
  FROM parsed
)
"""

PARSED_HITS_SQL = PARSED_HITS_SQL_TEMPLATE.format(catalog=BUILTIN_CATALOG_SQL)

# Attribution on top of the parsed hits; ``{scope}`` is '' or 'feed_file, '.
ATTRIBUTED_HITS_SQL_TEMPLATE = PARSED_HITS_SQL_TEMPLATE + """,
attributed AS (
  SELECT *,
    last_value(engine IGNORE NULLS) OVER w AS last_engine,
    last_value(keyword IGNORE NULLS) OVER w AS last_keyword
  FROM revenue
  WINDOW w AS (PARTITION BY {{scope}}ip
               ORDER BY t_num NULLS FIRST, hit_time_gmt NULLS FIRST, is_purchase NULLS FIRST,
                        referrer NULLS FIRST, product_list NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

ATTRIBUTED_HITS_SQL = ATTRIBUTED_HITS_SQL_TEMPLATE.format(catalog=BUILTIN_CATALOG_SQL).format(scope="")
ATTRIBUTED_BY_FILE_SQL = ATTRIBUTED_HITS_SQL_TEMPLATE.format(catalog=BUILTIN_CATALOG_SQL).format(scope="feed_file, ")
ATTRIBUTED_WITH_TABLE_CATALOG_SQL = ATTRIBUTED_HITS_SQL_TEMPLATE.format(catalog=TABLE_CATALOG_SQL).format(scope="")

HIT_SEARCH_ENGINE_SQL = PARSED_HITS_SQL + "SELECT hit_id, engine FROM revenue"
HIT_SEARCH_KEYWORD_SQL = PARSED_HITS_SQL + "SELECT hit_id, keyword FROM revenue"
HIT_SITE_KEYWORD_SQL = PARSED_HITS_SQL + "SELECT hit_id, site_keyword FROM revenue"
HIT_PURCHASE_FLAG_SQL = PARSED_HITS_SQL + "SELECT hit_id, is_purchase FROM revenue"
HIT_PRODUCT_REVENUE_SQL = PARSED_HITS_SQL + "SELECT hit_id, price, is_valid FROM revenue"
HIT_PURCHASE_REVENUE_SQL = PARSED_HITS_SQL + "SELECT hit_id, is_purchase, revenue FROM revenue"
HIT_PRODUCT_FIELDS_SQL = """
SELECT hit_id, CAST(pos - 1 AS INTEGER) AS pos, fields[pos] AS field
FROM (SELECT hit_id, string_split(product_list, ';') AS fields FROM hits WHERE product_list IS NOT NULL) s,
     range(1, len(fields) + 1) r(pos)
"""
HIT_REFERRER_PARAMS_SQL = PARSED_HITS_SQL + """
SELECT hit_id, CAST(pos - 1 AS INTEGER) AS pos, params[pos] AS param
FROM (SELECT hit_id, params FROM revenue WHERE params IS NOT NULL) s, range(1, len(params) + 1) r(pos)
"""
HIT_CLEAN_REFERRER_SQL = """
SELECT hit_id, trim(regexp_split_to_array(referrer, '(?s).//')[2]) AS referral_cleaned FROM hits
"""
ENRICHED_HITS_SQL = PARSED_HITS_SQL + """
SELECT hit_id, ip, hit_time_gmt, referrer, product_list,
       string_split(product_list, ';') AS product_array,
       trim(regexp_split_to_array(referrer, '(?s).//')[2]) AS referral_cleaned,
       engine AS final_referral, keyword, revenue AS total_revenue
FROM revenue
"""
LAST_TOUCH_ENGINE_SQL = ATTRIBUTED_HITS_SQL + "SELECT hit_id, ip, hit_time_gmt, last_engine FROM attributed"
LAST_TOUCH_KEYWORD_SQL = ATTRIBUTED_HITS_SQL + "SELECT hit_id, ip, hit_time_gmt, last_keyword FROM attributed"
ATTRIBUTED_HITS_STAGE_SQL = ATTRIBUTED_HITS_SQL + """
SELECT hit_id, ip, hit_time_gmt, referrer, engine AS final_referral, revenue AS total_revenue,
       last_engine AS last_final_referral, last_keyword
FROM attributed
"""
ATTRIBUTED_PURCHASES_SQL = ATTRIBUTED_HITS_SQL + """
SELECT hit_id, ip, hit_time_gmt, feed_file, revenue, last_engine, last_keyword
FROM attributed WHERE is_purchase = 1
"""
VISITOR_TIMELINE_SQL = PARSED_HITS_SQL + """
SELECT hit_id, ip, hit_time_gmt,
       rank() OVER (PARTITION BY ip ORDER BY t_num NULLS FIRST, hit_time_gmt NULLS FIRST,
                    is_purchase NULLS FIRST, referrer NULLS FIRST, product_list NULLS FIRST) AS seq,
       engine AS final_referral, keyword, revenue AS total_revenue
FROM revenue
"""
