"""Queries that write files, read notifications or check the delivered log.

Queries that must write take their output location from the session's
shared folder (``spark.checkpoint.dir``): each run writes below a new folder
of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.operators.quality import bad_amounts, quality_by_file
from clickcredit.operators.report import rank_report
from clickcredit.plans.hit_queries import ATTRIBUTED_BY_FILE_SQL, ATTRIBUTED_HITS_SQL_TEMPLATE, BUILTIN_CATALOG_SQL
from clickcredit.plans.job import keyword_report
from clickcredit.session import run_folder
from clickcredit.sources.hitlog import read_hits, read_table
from clickcredit.sources.notices import announced_files, announcement_days, delivery_audit, input_paths
from clickcredit.sources.sinks import RUN_DATE, publish_dated_reports, publish_report, read_dated_reports, read_report, write_report

DEFAULT_RUN_DATE = dt.date(2026, 3, 31)


def report_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranked report as one comma-separated file and read it back."""
    folder = run_folder(spark, "report")
    write_report(keyword_report(read_hits(spark, data_dir)), folder)
    return read_report(spark, folder)


def dated_report_publish(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Publish the ranked report as the run date's ``.tab`` file and read it back."""
    folder = run_folder(spark, "published")
    path = publish_report(keyword_report(read_hits(spark, data_dir)), folder, run_date)
    return rank_report(read_report(spark, path, sep="\t"))


def bad_amount_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside hits whose first product price is not a number: the rows
    are written to a quarantine table, which is returned."""
    folder = run_folder(spark, "quarantine")
    bad_amounts(read_hits(spark, data_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def hit_log_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation summary per delivered feed file."""
    return quality_by_file(read_hits(spark, data_dir))


def notice_input_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input path each storage notification starts a report run on."""
    return input_paths(read_table(spark, data_dir, "storage_notices"))


def notified_file_reports(spark: SparkSession, data_dir: str, unmatched: str | None = None) -> DataFrame:
    """Per-file reports for the files that notifications announce, each once.

    Only announced files are read into the report (a semi-join on the file
    name, planned as a broadcast when the announced list is small). Announced
    objects holding no hits, such as checksum files, are written as a table to
    the folder ``unmatched``, by default a new one below the shared folder.
    """
    hits = read_hits(spark, data_dir)
    announced = announced_files(read_table(spark, data_dir, "storage_notices"))
    chosen = hits.join(announced, hits["feed_file"] == announced["file"], "left_semi")
    report = keyword_report(chosen, scope=("feed_file",)).withColumnRenamed("feed_file", "source_file")
    _write_unmatched(announced, hits, unmatched)
    return report


def _write_unmatched(announced: DataFrame, hits: DataFrame, folder: str | None) -> None:
    """Write the announced objects that hold no hits to ``folder``, or to a new one below the shared folder."""
    delivered = hits.select(F.col("feed_file").alias("file")).distinct()
    empty = announced.join(delivered, "file", "left_anti")
    empty.write.mode("overwrite").parquet(folder or run_folder(hits.sparkSession, "announced-without-hits"))


def announced_daily_publish(spark: SparkSession, data_dir: str, folder: str | None = None, unmatched: str | None = None) -> DataFrame:
    """The whole production run: one report file per day, over the files first announced on it.

    A day's visitor history starts and ends with its files. The reports are
    published in ``folder``, by default a new one below the shared folder, and
    all that it holds is read back. Announced objects without hits go to
    ``unmatched`` as in :func:`notified_file_reports`.
    """
    folder = folder or run_folder(spark, "daily-reports")
    hits = read_hits(spark, data_dir)
    announced = announcement_days(read_table(spark, data_dir, "storage_notices"))
    dated = hits.join(announced, hits["feed_file"] == announced["file"])
    publish_dated_reports(keyword_report(dated, scope=(RUN_DATE,)), folder)
    _write_unmatched(announced, hits, unmatched)
    return read_dated_reports(spark, folder)


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications against the hits loaded, for every object that either names."""
    return delivery_audit(read_table(spark, data_dir, "storage_notices"), read_hits(spark, data_dir))


NOTICE_INPUT_PATHS_SQL = """
SELECT notice_id, 's3://' || records[1].bucket || '/' || records[1].key AS input_path
FROM storage_notices WHERE records IS NOT NULL AND len(records) > 0
"""
FEED_DELIVERY_AUDIT_SQL = """
WITH listed AS (
  SELECT notice_id, received_at, url_decode(replace(r.key, '+', ' ')) AS object_key, min(i) AS place
  FROM (SELECT notice_id, received_at, records, unnest(range(1, len(records) + 1)) AS i FROM storage_notices), (SELECT 1) one,
       LATERAL (SELECT records[i] AS r) record
  WHERE r.key IS NOT NULL GROUP BY ALL
),
announced AS (SELECT object_key, count(*) AS notices, count(*) FILTER (WHERE place = 1) AS run_starts, min(received_at) AT TIME ZONE 'UTC' AS first_received FROM listed GROUP BY ALL),
loaded AS (SELECT feed_file AS object_key, count(*) AS hit_rows FROM hits GROUP BY ALL)
SELECT object_key, coalesce(notices, 0) AS notices, coalesce(run_starts, 0) AS run_starts, first_received, coalesce(hit_rows, 0) AS hit_rows
FROM announced FULL JOIN loaded USING (object_key)
"""
HIT_LOG_QUALITY_BY_FILE_SQL = """
WITH f AS (
  SELECT *, string_split(product_list, ';')[4] AS pf,
         coalesce(list_contains(string_split(event_list, ','), '1'), false) AS purchase
  FROM hits
), g AS (
  SELECT *, (pf IS NOT NULL AND trim(pf) <> '' AND TRY_CAST(trim(pf) AS DECIMAL(18,2)) IS NULL) AS bad
  FROM f
)
SELECT feed_file,
       COUNT(*) AS hit_rows,
       COUNT(DISTINCT hit_id) AS distinct_hits,
       COUNT(*) FILTER (WHERE ip IS NULL) AS null_ip,
       COUNT(*) FILTER (WHERE hit_time_gmt IS NULL OR NOT regexp_full_match(hit_time_gmt, '[0-9]{1,10}')) AS bad_time,
       COUNT(*) FILTER (WHERE referrer IS NULL OR trim(referrer) = '') AS no_referrer,
       COUNT(*) FILTER (WHERE purchase) AS purchases,
       COUNT(*) FILTER (WHERE bad) AS bad_price,
       COUNT(*) FILTER (WHERE bad AND purchase) AS bad_price_purchases
FROM g GROUP BY feed_file
"""
BAD_AMOUNT_QUARANTINE_SQL = """
WITH f AS (SELECT *, string_split(product_list, ';')[4] AS pf FROM hits)
SELECT hit_id, feed_file,
       CAST(coalesce(list_contains(string_split(event_list, ','), '1'), false) AS INTEGER) AS is_purchase,
       pf AS price_field
FROM f WHERE pf IS NOT NULL AND trim(pf) <> '' AND TRY_CAST(trim(pf) AS DECIMAL(18,2)) IS NULL
"""
NOTIFIED_FILE_REPORTS_SQL = ATTRIBUTED_BY_FILE_SQL.replace(
    "FROM hits h CROSS JOIN cat",
    """FROM (SELECT * FROM hits WHERE feed_file IN (
             SELECT url_decode(replace(records[1].key, '+', ' ')) FROM storage_notices
             WHERE records IS NOT NULL AND len(records) > 0)) h CROSS JOIN cat""",
) + """
SELECT feed_file AS source_file, last_engine AS search_engine_domain, last_keyword AS search_keyword,
       CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM attributed GROUP BY ALL
"""
ANNOUNCED_DAILY_PUBLISH_SQL = ATTRIBUTED_HITS_SQL_TEMPLATE.format(catalog=BUILTIN_CATALOG_SQL).format(scope="run_date, ").replace(
    "FROM hits h CROSS JOIN cat",
    """FROM (SELECT hits.*, run_date FROM hits JOIN (
             SELECT url_decode(replace(records[1].key, '+', ' ')) AS feed_file, CAST(min(received_at) AT TIME ZONE 'UTC' AS DATE) AS run_date
             FROM storage_notices WHERE records IS NOT NULL AND len(records) > 0 GROUP BY 1) days USING (feed_file)) h CROSS JOIN cat""",
) + """
SELECT run_date, last_engine AS search_engine_domain, last_keyword AS search_keyword, CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM attributed GROUP BY ALL
"""
