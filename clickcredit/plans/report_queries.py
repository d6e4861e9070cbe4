"""Revenue, reach and control reports over attributed hits.

Each query takes a session and the folder holding the tables and returns a
DataFrame; ``*_SQL`` constants state the same results in DuckDB SQL (see
:mod:`clickcredit.plans.hit_queries`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.functions import expressions as X
from clickcredit.functions.catalog import EngineCatalog
from clickcredit.operators.enrich import with_search_fields
from clickcredit.operators.report import (
    ENGINE,
    KEYWORD,
    REVENUE,
    preview,
    rank_report,
    ranked,
    revenue_by,
    revenue_by_search,
    visitor_key,
    with_share,
)
from clickcredit.plans.hit_queries import (
    ATTRIBUTED_BY_FILE_SQL,
    ATTRIBUTED_HITS_SQL,
    ATTRIBUTED_WITH_TABLE_CATALOG_SQL,
    PARSED_HITS_SQL,
)
from clickcredit.plans.job import attributed_hits, keyword_report
from clickcredit.sources.hitlog import read_hits, read_table


def revenue_by_engine_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per last-touch (engine, keyword), zero and NULL pairs kept."""
    return keyword_report(read_hits(spark, data_dir))


def search_keyword_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's report over the hit table, in ranked order."""
    return rank_report(keyword_report(read_hits(spark, data_dir)))


def ranked_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with rank 1, 2, ... (revenue desc, engine, keyword; NULLs first)."""
    return ranked(keyword_report(read_hits(spark, data_dir)))


def stage_preview(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The top ``n`` rows of the ranked report."""
    return preview(keyword_report(read_hits(spark, data_dir)), n)


def per_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with visitor history limited to each feed file."""
    report = keyword_report(read_hits(spark, data_dir), scope=("feed_file",))
    return report.withColumnRenamed("feed_file", "source_file")


def revenue_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per last-touch engine with each engine's share of the total.

    One row per catalogue engine plus one for unattributed revenue, so the
    share's total runs over a handful of rows.
    """
    hits = attributed_hits(read_hits(spark, data_dir))
    return with_share(revenue_by(hits, "last_engine", ENGINE))


def revenue_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per last-touch keyword, whatever engine it came with."""
    return revenue_by(attributed_hits(read_hits(spark, data_dir)), "last_keyword", KEYWORD)


def daily_keyword_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report split by the UTC day of each hit; attribution over all days."""
    hits = attributed_hits(read_hits(spark, data_dir))
    hits = hits.withColumn("day", X.col(X.epoch_day("hit_time_gmt")))
    return revenue_by_search(hits, scope=("day",))


def dedup_keyword_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with re-delivered hits (repeated ``hit_id``) counted once.

    Copies of a hit are identical rows, so they sit next to each other in the
    visitor's ordered window; the second and later copies are flagged there
    and dropped after attribution, without a separate shuffle on ``hit_id``.
    """
    attributed = attributed_hits(read_hits(spark, data_dir), keep=("hit_id",), copy_flag="_copy")
    return revenue_by_search(attributed.filter(~F.col("_copy")))


def visitors_by_engine_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, buying visitors, purchases and revenue per last-touch pair.

    Two aggregation levels, each with a map-side partial step: first per
    (pair, visitor), then per pair.
    """
    hits = attributed_hits(read_hits(spark, data_dir))
    per_visitor = hits.groupBy("last_engine", "last_keyword", visitor_key().alias("_v")).agg(
        F.sum("is_purchase").alias("_purchases"), F.sum("revenue").alias("_revenue")
    )
    return per_visitor.groupBy("last_engine", "last_keyword").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count(F.when(F.col("_purchases") > 0, True)).alias("buyers"),
        F.sum("_purchases").cast("bigint").alias("purchases"),
        F.sum("_revenue").cast("double").alias(REVENUE),
    ).select(
        F.col("last_engine").alias(ENGINE),
        F.col("last_keyword").alias(KEYWORD),
        "visitors",
        "buyers",
        "purchases",
        REVENUE,
    )


def approx_visitors_by_engine_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors (HyperLogLog++, 1% target error) and
    exact revenue per last-touch pair, in one aggregation."""
    hits = attributed_hits(read_hits(spark, data_dir))
    return hits.groupBy("last_engine", "last_keyword").agg(
        F.approx_count_distinct(visitor_key(), rsd=0.01).alias("visitors_approx"),
        F.sum("revenue").cast("double").alias(REVENUE),
    ).select(
        F.col("last_engine").alias(ENGINE), F.col("last_keyword").alias(KEYWORD), "visitors_approx", REVENUE
    )


def approx_purchase_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of purchase revenue per
    last-touch engine (mergeable quantile sketches, actual values)."""
    hits = attributed_hits(read_hits(spark, data_dir)).filter(F.col("is_purchase") == 1)
    return hits.groupBy("last_engine").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile_approx("revenue", [0.5, 0.9], 10_000).alias("_q"),
    ).select(
        F.col("last_engine").alias(ENGINE),
        "purchases",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def approx_top_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent own search keywords with their hit counts.

    Counts are exact (a partial-aggregated group-by) and the top ``k`` is a
    distributed top-k, which is within any approximation bound. The NULL
    keyword (hits without one) is dropped after the top ``k + 1``: a filter
    on the parsed keyword below the aggregate would be pushed under the
    parsing projection and evaluate the parsers twice per hit.
    """
    hits = with_search_fields(read_hits(spark, data_dir).select("referrer"), engine=None)
    counts = hits.groupBy("keyword").agg(F.count(F.lit(1)).alias("count_approx"))
    top = counts.orderBy(F.col("count_approx").desc(), F.col("keyword").asc_nulls_first()).limit(k + 1)
    return top.filter(F.col("keyword").isNotNull()).orderBy(F.col("count_approx").desc(), "keyword").limit(k)


def engine_keyword_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-referred hits and visitors per own (engine, keyword), before attribution.

    Hits without engine and keyword form one group that is dropped by a
    filter on an aggregate output, which Catalyst cannot push under the
    parsing projection (a filter on the parsed columns would be, and would
    evaluate the parsers twice per hit).
    """
    hits = with_search_fields(read_hits(spark, data_dir).select("ip", "referrer"))
    per_visitor = hits.groupBy("engine", "keyword", visitor_key().alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    searched = (F.col("engine").isNotNull() | F.col("keyword").isNotNull()).cast("int")
    groups = per_visitor.groupBy("engine", "keyword").agg(
        F.sum("_n").cast("bigint").alias("search_hits"),
        F.count(F.lit(1)).alias("visitors"),
        F.max(searched).alias("_searched"),
    )
    return groups.filter(F.col("_searched") == 1).drop("_searched")


def report_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of control totals for a report run.

    Hits are first aggregated per last-touch pair (map-side combined); the
    pair rows then give every total, the report's row count and the
    unattributed (NULL, NULL) revenue in one global aggregate.
    """
    hits = attributed_hits(read_hits(spark, data_dir))
    pairs = hits.groupBy("last_engine", "last_keyword").agg(
        F.count(F.lit(1)).alias("_hits"),
        F.count("engine").alias("_engine_hits"),
        F.count("keyword").alias("_keyword_hits"),
        F.sum("is_purchase").alias("_purchases"),
        F.sum("revenue").alias("_revenue"),
    )
    unattributed = F.when(F.col("last_engine").isNull() & F.col("last_keyword").isNull(), F.col("_revenue"))
    return pairs.agg(
        F.coalesce(F.sum("_hits"), F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce(F.sum("_engine_hits"), F.lit(0)).cast("bigint").alias("engine_hits"),
        F.coalesce(F.sum("_keyword_hits"), F.lit(0)).cast("bigint").alias("keyword_hits"),
        F.coalesce(F.sum("_purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.count(F.lit(1)).alias("report_rows"),
        F.coalesce(F.sum("_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum(unattributed).cast("double"), F.lit(0.0)).alias("unattributed_revenue"),
    )


def attribution_scope_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue that moves between pairs when history is cut at file borders.

    One read and one shuffle of the hits: each hit is attributed over the
    whole history and within its feed file in the same pass, then credits its
    revenue to both pairs (as whole and as per-file revenue) and one
    aggregation sums both sides per pair.
    """
    hits = attributed_hits(read_hits(spark, data_dir), keep=("feed_file",), within=("feed_file",))
    zero = F.lit(0).cast("decimal(18,2)")
    credits = hits.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("last_engine").alias("e"), F.col("last_keyword").alias("k"),
                    F.col("revenue").alias("w"), zero.alias("f"),
                ),
                F.struct(
                    F.col("last_engine_within").alias("e"), F.col("last_keyword_within").alias("k"),
                    zero.alias("w"), F.col("revenue").alias("f"),
                ),
            )
        ).alias("c")
    )
    pairs = credits.groupBy(F.col("c.e").alias(ENGINE), F.col("c.k").alias(KEYWORD)).agg(
        F.sum("c.w").alias("_w"), F.sum("c.f").alias("_f")
    )
    return pairs.select(
        ENGINE,
        KEYWORD,
        F.col("_w").cast("double").alias("whole_revenue"),
        F.col("_f").cast("double").alias("file_revenue"),
        (F.col("_w") - F.col("_f")).cast("double").alias("gap"),
    )


def revenue_by_search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per last-touch engine and search *phrase*: the keyword's
    spellings (percent-encoded, padded, differently cased) folded together,
    with the number of distinct spellings seen. Two partial-combined
    aggregation levels: per (engine, phrase, spelling), then per phrase."""
    hits = attributed_hits(read_hits(spark, data_dir))
    hits = hits.withColumn("_phrase", X.col(X.search_phrase("last_keyword")))
    spellings = hits.groupBy("last_engine", "_phrase", "last_keyword").agg(F.sum("revenue").alias("_revenue"))
    return spellings.groupBy("last_engine", "_phrase").agg(
        F.count("last_keyword").alias("spellings"),
        F.sum("_revenue").cast("double").alias(REVENUE),
    ).select(F.col("last_engine").alias(ENGINE), F.col("_phrase").alias("search_phrase"), "spellings", REVENUE)


def attribution_coverage_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: purchases and revenue, and the part of each that no
    search engine or keyword is credited with (attribution over the whole
    history), with the unattributed share of the file's revenue."""
    hits = attributed_hits(read_hits(spark, data_dir), keep=("feed_file",)).filter(F.col("is_purchase") == 1)
    unattributed = F.col("last_engine").isNull() & F.col("last_keyword").isNull()
    per_file = hits.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("revenue").alias("_revenue"),
        F.count(F.when(unattributed, True)).alias("unattributed_purchases"),
        F.coalesce(F.sum(F.when(unattributed, F.col("revenue"))), F.lit(0)).alias("_unattributed"),
    )
    return per_file.select(
        "feed_file",
        "purchases",
        F.col("_revenue").cast("double").alias(REVENUE),
        "unattributed_purchases",
        F.col("_unattributed").cast("double").alias("unattributed_revenue"),
        F.when(F.col("_revenue") != 0, F.col("_unattributed") / F.col("_revenue")).cast("double").alias("unattributed_share"),
    )


def extended_engine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked report with the engine catalogue read from ``engine_params``."""
    catalog = EngineCatalog.from_table(read_table(spark, data_dir, "engine_params"))
    return rank_report(keyword_report(read_hits(spark, data_dir), catalog))


_PAIR_REPORT = """
SELECT last_engine AS search_engine_domain, last_keyword AS search_keyword,
       CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM attributed GROUP BY ALL
"""

REVENUE_BY_ENGINE_KEYWORD_SQL = ATTRIBUTED_HITS_SQL + _PAIR_REPORT
SEARCH_KEYWORD_PERFORMANCE_SQL = REVENUE_BY_ENGINE_KEYWORD_SQL
EXTENDED_ENGINE_REPORT_SQL = ATTRIBUTED_WITH_TABLE_CATALOG_SQL + _PAIR_REPORT
RANKED_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, search_engine_domain ASC NULLS FIRST,
                                   search_keyword ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM ({REVENUE_BY_ENGINE_KEYWORD_SQL})
"""
STAGE_PREVIEW_SQL = f"SELECT * FROM ({RANKED_REPORT_SQL}) WHERE rank <= 50"
PER_FILE_REPORT_SQL = ATTRIBUTED_BY_FILE_SQL + """
SELECT feed_file AS source_file, last_engine AS search_engine_domain, last_keyword AS search_keyword,
       CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM attributed GROUP BY ALL
"""
REVENUE_BY_ENGINE_SQL = ATTRIBUTED_HITS_SQL + """
SELECT last_engine AS search_engine_domain, CAST(SUM(revenue) AS DOUBLE) AS revenue,
       CASE WHEN SUM(SUM(revenue)) OVER () <> 0
            THEN CAST(SUM(revenue) AS DOUBLE) / CAST(SUM(SUM(revenue)) OVER () AS DOUBLE) END AS share
FROM attributed GROUP BY ALL
"""
REVENUE_BY_KEYWORD_SQL = ATTRIBUTED_HITS_SQL + """
SELECT last_keyword AS search_keyword, CAST(SUM(revenue) AS DOUBLE) AS revenue FROM attributed GROUP BY ALL
"""
DAILY_KEYWORD_PERFORMANCE_SQL = ATTRIBUTED_HITS_SQL + """
SELECT CASE WHEN regexp_full_match(hit_time_gmt, '[0-9]{1,10}')
            THEN CAST(to_timestamp(CAST(hit_time_gmt AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) END AS day,
       last_engine AS search_engine_domain, last_keyword AS search_keyword,
       CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM attributed GROUP BY ALL
"""
DEDUP_KEYWORD_PERFORMANCE_SQL = (
    ATTRIBUTED_HITS_SQL.replace("FROM hits h CROSS JOIN cat", "FROM (SELECT DISTINCT * FROM hits) h CROSS JOIN cat")
    + _PAIR_REPORT
)
VISITORS_BY_ENGINE_KEYWORD_SQL = ATTRIBUTED_HITS_SQL + """
SELECT last_engine AS search_engine_domain, last_keyword AS search_keyword,
       COUNT(DISTINCT coalesce(ip, chr(0) || 'null')) AS visitors,
       COUNT(DISTINCT CASE WHEN is_purchase = 1 THEN coalesce(ip, chr(0) || 'null') END) AS buyers,
       CAST(SUM(is_purchase) AS BIGINT) AS purchases,
       CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM attributed GROUP BY ALL
"""
ENGINE_KEYWORD_SEARCH_HITS_SQL = PARSED_HITS_SQL + """
SELECT engine, keyword, COUNT(*) AS search_hits, COUNT(DISTINCT coalesce(ip, chr(0) || 'null')) AS visitors
FROM revenue WHERE engine IS NOT NULL OR keyword IS NOT NULL GROUP BY ALL
"""
REPORT_CONTROL_TOTALS_SQL = ATTRIBUTED_HITS_SQL + """,
report_pairs AS (SELECT last_engine, last_keyword, SUM(revenue) AS revenue FROM attributed GROUP BY ALL)
SELECT (SELECT COUNT(*) FROM attributed) AS hits,
       (SELECT COUNT(engine) FROM attributed) AS engine_hits,
       (SELECT COUNT(keyword) FROM attributed) AS keyword_hits,
       (SELECT CAST(coalesce(SUM(is_purchase), 0) AS BIGINT) FROM attributed) AS purchases,
       (SELECT COUNT(*) FROM report_pairs) AS report_rows,
       (SELECT CAST(coalesce(SUM(revenue), 0) AS DOUBLE) FROM attributed) AS total_revenue,
       (SELECT CAST(coalesce(SUM(revenue), 0) AS DOUBLE) FROM report_pairs
         WHERE last_engine IS NULL AND last_keyword IS NULL) AS unattributed_revenue
"""
ATTRIBUTION_SCOPE_GAP_SQL = f"""
WITH whole AS ({REVENUE_BY_ENGINE_KEYWORD_SQL}),
per_file AS ({PER_FILE_REPORT_SQL}),
files AS (SELECT search_engine_domain, search_keyword, SUM(revenue) AS revenue FROM per_file GROUP BY ALL),
keys AS (SELECT search_engine_domain, search_keyword FROM whole UNION SELECT search_engine_domain, search_keyword FROM files)
SELECT k.search_engine_domain, k.search_keyword,
       coalesce(w.revenue, 0) AS whole_revenue, coalesce(f.revenue, 0) AS file_revenue,
       coalesce(w.revenue, 0) - coalesce(f.revenue, 0) AS gap
FROM keys k
LEFT JOIN whole w ON k.search_engine_domain IS NOT DISTINCT FROM w.search_engine_domain
                 AND k.search_keyword IS NOT DISTINCT FROM w.search_keyword
LEFT JOIN files f ON k.search_engine_domain IS NOT DISTINCT FROM f.search_engine_domain
                 AND k.search_keyword IS NOT DISTINCT FROM f.search_keyword
"""
RUNNING_REPORT_TOTALS_SQL = f"""
SELECT search_engine_domain, search_keyword, SUM(revenue) AS revenue
FROM ({PER_FILE_REPORT_SQL}) GROUP BY ALL
"""
ATTRIBUTION_COVERAGE_BY_FILE_SQL = ATTRIBUTED_HITS_SQL + """
SELECT feed_file, COUNT(*) AS purchases, CAST(SUM(revenue) AS DOUBLE) AS revenue,
       COUNT(*) FILTER (WHERE last_engine IS NULL AND last_keyword IS NULL) AS unattributed_purchases,
       CAST(coalesce(SUM(revenue) FILTER (WHERE last_engine IS NULL AND last_keyword IS NULL), 0) AS DOUBLE)
           AS unattributed_revenue,
       CASE WHEN SUM(revenue) <> 0
            THEN CAST(coalesce(SUM(revenue) FILTER (WHERE last_engine IS NULL AND last_keyword IS NULL), 0) AS DOUBLE)
                 / CAST(SUM(revenue) AS DOUBLE) END AS unattributed_share
FROM attributed WHERE is_purchase = 1 GROUP BY feed_file
"""
