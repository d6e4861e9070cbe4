"""Monitoring reports: hits that arrive late, and how far heavy visitors skew the work.

Each query takes a session and the folder holding the tables and returns a
DataFrame; the ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.functions import expressions as X
from clickcredit.operators.enrich import with_purchase_revenue
from clickcredit.plans.hit_queries import ATTRIBUTED_HITS_SQL, PARSED_HITS_SQL
from clickcredit.plans.job import attributed_hits
from clickcredit.sources.hitlog import read_hits

# Feed files name the start of the time slice that they cover, in UTC.
SLICE_MARK = "slice="
SLICE_CHARS = len("YYYYMMDD-HHMM")


def _slice_start(feed_file: str) -> Column:
    """Start of a feed file's time slice; NULL if its name states none."""
    at = f"instr({feed_file}, '{SLICE_MARK}')"
    text = f"substr({feed_file}, {at} + {len(SLICE_MARK)}, {SLICE_CHARS})"
    parts = ", ".join(f"CAST(substr({text}, {start}, {size}) AS INT)" for start, size in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2)))
    return F.expr(f"CASE WHEN {at} > 0 AND {text} RLIKE '^[0-9]{{8}}-[0-9]{{4}}$' THEN try_make_timestamp({parts}, 0, 'UTC') END")


def _hit_seconds() -> Column:
    """Hit time in epoch seconds; NULL for other formats."""
    return F.expr(f"CASE WHEN {X.is_epoch_seconds('hit_time_gmt')} THEN CAST(hit_time_gmt AS BIGINT) END")


def _total(amount: Column | str) -> Column:
    """Exact sum as a double, 0 where nothing counts."""
    return F.coalesce(F.sum(amount).cast("double"), F.lit(0.0))


def late_hits_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file, the hits older than its time slice and the revenue they take with them.

    A late hit's home is the file, named alike but for the slice, whose slice
    is the latest to start at or before the hit. ``revenue_in`` is what a
    file's late hits bring into it, ``revenue_out`` what hits at home in it
    carried to later files. Slices start at whole minutes, so late revenue is
    summed per minute before homes are looked up.
    """
    hits = with_purchase_revenue(read_hits(spark, data_dir).select("feed_file", "hit_time_gmt", "event_list", "product_list"))
    seconds = _hit_seconds()
    late = seconds < F.unix_seconds(_slice_start("feed_file"))
    minutes = hits.groupBy("feed_file", F.when(late, F.floor(seconds / 60)).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue")
    )
    is_late = F.col("minute").isNotNull()
    files = minutes.groupBy("feed_file").agg(
        F.sum("n").alias("hits"),
        F.coalesce(F.sum(F.when(is_late, F.col("n"))), F.lit(0)).alias("late_hits"),
        _total(F.when(is_late, F.col("revenue"))).alias("revenue_in"),
    )
    at = F.instr("feed_file", SLICE_MARK) + len(SLICE_MARK)
    series = F.struct(F.expr(f"substr(feed_file, 1, instr(feed_file, '{SLICE_MARK}'))"), F.col("feed_file").substr(at + SLICE_CHARS, F.length("feed_file")))
    start = _slice_start("feed_file")
    starts = files.where(start.isNotNull()).select(
        series.alias("series"), F.floor(F.unix_seconds(start) / 60).alias("minute"), F.col("feed_file").alias("home"), F.lit(None).cast("decimal(38,2)").alias("revenue")
    )
    moved = minutes.where(is_late).groupBy(series.alias("series"), "minute").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    # A file sorts before the hits of the minute in which its slice starts.
    timeline = Window.partitionBy("series").orderBy("minute", F.col("home").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    homes = starts.unionByName(moved.withColumn("home", F.lit(None).cast("string"))).withColumn("found", F.last("home", ignorenulls=True).over(timeline))
    out = homes.where("found is not null").groupBy(F.col("found").alias("feed_file")).agg(_total("revenue").alias("revenue_out"))
    return files.join(out, "feed_file", "left").select(
        "feed_file", start.alias("slice_start"), "hits", "late_hits", "revenue_in", F.coalesce("revenue_out", F.lit(0.0)).alias("revenue_out")
    )


def hot_visitor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, time span, purchases and revenue per visitor, all visitors included.

    ``attributed_revenue`` is the part of the revenue that some engine or
    keyword is credited with. A NULL address is one visitor.
    """
    hits = attributed_hits(read_hits(spark, data_dir)).withColumn("seconds", _hit_seconds())
    credited = F.col("last_engine").isNotNull() | F.col("last_keyword").isNotNull()
    profile = hits.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("seconds").alias("first_time"),
        F.max("seconds").alias("last_time"),
        F.sum("is_purchase").cast("bigint").alias("purchases"),
        _total("revenue").alias("revenue"),
        _total(F.when(credited, F.col("revenue"))).alias("attributed_revenue"),
    )
    return profile.select("ip", "hits", "first_time", "last_time", (F.col("last_time") - F.col("first_time")).alias("span_seconds"), "purchases", "revenue", "attributed_revenue")


LATE_HITS_BY_FILE_SQL = PARSED_HITS_SQL + """,
sliced AS (
  SELECT feed_file, revenue,
         CASE WHEN regexp_full_match(hit_time_gmt, '[0-9]{1,10}') THEN CAST(hit_time_gmt AS BIGINT) END AS t,
         try_strptime(regexp_extract(feed_file, 'slice=([0-9]{8}-[0-9]{4})', 1), '%Y%m%d-%H%M') AS slice_start,
         regexp_replace(feed_file, 'slice=[0-9]{8}-[0-9]{4}', 'slice=') AS series
  FROM revenue
),
files AS (
  SELECT feed_file, slice_start, series, COUNT(*) AS hits,
         COUNT(*) FILTER (WHERE t < epoch(slice_start)) AS late_hits,
         CAST(coalesce(SUM(revenue) FILTER (WHERE t < epoch(slice_start)), 0) AS DOUBLE) AS revenue_in
  FROM sliced GROUP BY ALL
),
homes AS (
  SELECT s.revenue, (SELECT arg_max(f.feed_file, f.slice_start) FROM files f
                     WHERE f.series = s.series AND epoch(f.slice_start) <= s.t) AS home
  FROM sliced s WHERE s.t < epoch(s.slice_start)
)
SELECT feed_file, slice_start, hits, late_hits, revenue_in,
       CAST(coalesce((SELECT SUM(revenue) FROM homes WHERE home = feed_file), 0) AS DOUBLE) AS revenue_out
FROM files
"""
HOT_VISITOR_PROFILE_SQL = ATTRIBUTED_HITS_SQL + """,
timed AS (
  SELECT *, CASE WHEN regexp_full_match(hit_time_gmt, '[0-9]{1,10}') THEN CAST(hit_time_gmt AS BIGINT) END AS t FROM attributed
)
SELECT ip, COUNT(*) AS hits, MIN(t) AS first_time, MAX(t) AS last_time, MAX(t) - MIN(t) AS span_seconds,
       CAST(SUM(is_purchase) AS BIGINT) AS purchases, CAST(SUM(revenue) AS DOUBLE) AS revenue,
       CAST(coalesce(SUM(revenue) FILTER (WHERE last_engine IS NOT NULL OR last_keyword IS NOT NULL), 0) AS DOUBLE) AS attributed_revenue
FROM timed GROUP BY ip
"""
