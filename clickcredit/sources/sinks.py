"""Writing the report as a delimited file and reading it back.

The report is small (one row per engine and keyword), and a published report
is one file, so only this final, aggregated table is funnelled into a single
writer task; nothing hit-sized ever is.

Options keep every value intact on a round trip: NULL is written as ``\\N``
and ``''`` as ``""``, spaces around keywords are kept, quotes are doubled
inside quoted values, and revenue is written as a plain two-place decimal.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickcredit.operators.report import DISPLAY_HEADINGS, ENGINE, KEYWORD, REVENUE, report_order

NULL_MARKER = "\\N"
DATED_NAME = "_SearchKeywordPerformance.tab"
RUN_DATE = "run_date"

REPORT_FILE_SCHEMA = StructType([StructField(h, StringType(), True) for h in DISPLAY_HEADINGS])


def _csv_options(sep: str) -> dict[str, str]:
    return {
        "sep": sep,
        "header": "true",
        "nullValue": NULL_MARKER,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def _displayed() -> list[Column]:
    """Report columns under the display headings, revenue as a plain decimal string."""
    return [
        F.col(ENGINE).alias(DISPLAY_HEADINGS[0]),
        F.col(KEYWORD).alias(DISPLAY_HEADINGS[1]),
        F.col(REVENUE).cast("decimal(28,2)").cast("string").alias(DISPLAY_HEADINGS[2]),
    ]


def report_for_file(report: DataFrame) -> DataFrame:
    """Report rows in one partition and ranked order, as a file shows them."""
    return report.repartition(1).sortWithinPartitions(*report_order()).select(*_displayed())


def write_report(report: DataFrame, folder: str, sep: str = ",") -> None:
    """Replace ``folder`` with one delimited data file holding the ranked
    report under the display headings."""
    (
        report_for_file(report)
        .write.mode("overwrite")
        .options(**_csv_options(sep))
        .csv(folder)
    )


def _read_files(spark: SparkSession, path: str, sep: str, names: str = "*", *extra: Column) -> DataFrame:
    reader = spark.read.options(**_csv_options(sep)).option("enforceSchema", "false").option("pathGlobFilter", names)
    return reader.schema(REPORT_FILE_SCHEMA).csv(path).select(
        *extra,
        F.col(DISPLAY_HEADINGS[0]).alias(ENGINE),
        F.col(DISPLAY_HEADINGS[1]).alias(KEYWORD),
        F.col(DISPLAY_HEADINGS[2]).cast("decimal(28,2)").cast("double").alias(REVENUE),
    )


def read_report(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a written report back as (search_engine_domain, search_keyword, revenue)."""
    return _read_files(spark, path, sep)


def read_dated_reports(spark: SparkSession, folder: str, sep: str = "\t") -> DataFrame:
    """All reports published in a folder, each row with the ``run_date`` in its file's name."""
    run_date = F.col("_metadata.file_name").substr(1, len("YYYY-MM-DD")).cast("date").alias(RUN_DATE)
    return _read_files(spark, folder, sep, f"*{DATED_NAME}", run_date)


def dated_report_name(run_date: dt.date | str) -> str:
    """``YYYY-MM-DD_SearchKeywordPerformance.tab`` for the run date."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return f"{run_date.isoformat()}{DATED_NAME}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, hpath, hpath.getFileSystem(conf)


def _move_part(spark: SparkSession, written: str, folder: str, run_date: dt.date | str) -> str:
    """Rename the single part file in ``written`` onto the run date's name in ``folder``.

    One rename replaces that day's earlier file and leaves other days' files alone.
    """
    jvm, part_folder, fs = _hadoop_fs(spark, written)
    parts = [s.getPath() for s in fs.listStatus(part_folder) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one report part file, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{dated_report_name(run_date)}")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    context.rename(parts[0], target, options)
    return target.toString()


def _staging(folder: str) -> str:
    return f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"


def publish_report(report: DataFrame, folder: str, run_date: dt.date | str, sep: str = "\t") -> str:
    """Publish the ranked report as ``<folder>/<date>_SearchKeywordPerformance.tab``.

    Spark writes the single part file into a staging folder of this run, from
    where it is renamed onto the dated name. Returns the path of the published file.
    """
    spark = report.sparkSession
    staging = _staging(folder)
    write_report(report, staging, sep=sep)
    published = _move_part(spark, staging, folder, run_date)
    _, stage_path, fs = _hadoop_fs(spark, staging)
    fs.delete(stage_path, True)
    return published


def publish_dated_reports(reports: DataFrame, folder: str, sep: str = "\t") -> list[str]:
    """Publish the reports of many days at once, one file for each ``run_date``.

    Every file is named and written as by :func:`publish_report`. One job writes
    them all, a day per task. Returns the paths of the published files.
    """
    spark = reports.sparkSession
    staging = _staging(folder)
    ranked = reports.repartition(RUN_DATE).sortWithinPartitions(RUN_DATE, *report_order())
    ranked.select(RUN_DATE, *_displayed()).write.partitionBy(RUN_DATE).options(**_csv_options(sep)).csv(staging)
    _, stage_path, fs = _hadoop_fs(spark, staging)
    days = [s.getPath().getName() for s in fs.listStatus(stage_path) if s.isDirectory()]
    published = [_move_part(spark, f"{staging}/{day}", folder, day.partition("=")[2]) for day in sorted(days)]
    fs.delete(stage_path, True)
    return published
