"""Reports on hit-log files as they arrive.

The flow has two durable steps, both restartable:

1. **Ingest** (Structured Streaming). A file source watches the inbox and
   reads every new tab-separated file with the full hit-log schema; each hit
   is parsed (engine, keyword, purchase flag, revenue) with the same
   expressions as the batch job and appended to a Parquet table partitioned
   by source file. Progress lives in the checkpoint, and the file sink's
   commit log makes a batch visible exactly once, so a restart neither loses
   nor repeats rows. A purchase with a malformed price fails its batch and
   nothing of it is committed.
2. **Report** (batch, after each ingest). A manifest lists the files of the hit
   table that earlier passes have reported. A pass reads only those that are
   new, writes its results under its own number, and is done once the manifest
   names them. A pass that was stopped before that runs again under the same
   number and replaces what it left.

Each pass keeps three reports up to date:

* **per file**: every delivered file attributed on its own, so revenue never
  moves between files; a file that arrives in several deliveries is reported
  again over all of them;
* **running totals**: the per-file reports summed over all files. A pass logs
  by how much each file changes each total and adds that to the last totals;
* **carried history**: every delivery attributed with a history that continues
  from the ones before it. Each visitor's last engine and keyword are kept
  between passes, as versions that only hold the visitors a pass has seen.
"""

from __future__ import annotations

import os
import sys
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from clickcredit.functions import expressions as X
from clickcredit.functions.catalog import DEFAULT_CATALOG, EngineCatalog
from clickcredit.operators.attribution import attribute
from clickcredit.operators.enrich import search_hits, with_clean_referrer, with_product_fields
from clickcredit.operators.report import ENGINE, KEYWORD, REVENUE
from clickcredit.session import few_listing_tasks, written
from clickcredit.sources.hitlog import HIT_LOG_SCHEMA, TSV_READ_OPTIONS

SOURCE = "source_file"
FILES_PER_BATCH = 1000
FULL_VERSIONS = 20  # passes between two versions that hold all visitors
FILES_PER_TASK = 20  # reports that one task writes, each into a partition of its own

# Columns of the ingested hit table.
PARSED_COLUMNS = (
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
    "is_purchase",
    "feed_file",
    SOURCE,
)


@dataclass(frozen=True)
class ArrivalTables:
    """Where the arrival flow keeps its state, all below one shared folder."""

    root: str

    @property
    def hits(self) -> str:
        return os.path.join(self.root, "hits")

    @property
    def hits_checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "hits")

    @property
    def reports(self) -> str:
        return os.path.join(self.root, "reports")

    @property
    def manifest(self) -> str:
        """Files of the hit table that passes have reported, by pass."""
        return os.path.join(self.root, "manifest")

    def of_pass(self, kind: str, number: int) -> str:
        """A pass's ``changes``, ``totals``, ``carried`` report or ``visitors``."""
        return os.path.join(self.root, kind, f"pass={number}")


def hit_log_stream(spark: SparkSession, inbox: str, files_per_trigger: int = FILES_PER_BATCH, options: dict[str, str] = TSV_READ_OPTIONS) -> DataFrame:
    """Stream of hits from tab-separated files arriving anywhere below ``inbox``.

    ``source_file`` is the row's ``feed_file`` when the feed carries it, else
    the path of the file the row was read from. ``options`` say how the files
    are delimited; they need a header.
    """
    reader = (
        spark.readStream.schema(HIT_LOG_SCHEMA)
        .options(**options)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(files_per_trigger))
    )
    with few_listing_tasks(spark):
        stream = reader.csv(inbox)
    return stream.withColumn(SOURCE, F.coalesce(F.col("feed_file"), F.col("_metadata.file_path")))


def parse_arrivals(stream: DataFrame, catalog: EngineCatalog = DEFAULT_CATALOG) -> DataFrame:
    """Per-hit columns of the job's first stage plus the purchase flag."""
    parsed = with_clean_referrer(with_product_fields(search_hits(stream, catalog)))
    return parsed.select(
        "hit_id",
        "ip",
        "hit_time_gmt",
        "referrer",
        "product_list",
        "product_array",
        "referral_cleaned",
        F.col("engine").alias("final_referral"),
        "keyword",
        F.col("revenue").alias("total_revenue"),
        "is_purchase",
        "feed_file",
        SOURCE,
    )


def start_ingest(
    spark: SparkSession,
    inbox: str,
    tables: ArrivalTables,
    *,
    available_now: bool = True,
    files_per_trigger: int = FILES_PER_BATCH,
    trigger_seconds: int = 30,
    catalog: EngineCatalog = DEFAULT_CATALOG,
    options: dict[str, str] = TSV_READ_OPTIONS,
) -> StreamingQuery:
    """Start the ingest stream into ``tables.hits`` (partitioned by source file).

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps watching the inbox every ``trigger_seconds``.
    """
    parsed = parse_arrivals(hit_log_stream(spark, inbox, files_per_trigger, options), catalog)
    writer = (
        parsed.writeStream.format("parquet")
        .option("path", tables.hits)
        .option("checkpointLocation", tables.hits_checkpoint)
        .partitionBy(SOURCE)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    with few_listing_tasks(spark):  # the stream keeps the settings it starts with
        return writer.start()


def ingested_hits(spark: SparkSession, tables: ArrivalTables, files: list[str] | None = None) -> DataFrame:
    """The committed rows of the ingested hit table, or those in some of its files.

    The table's log names its files, so none of its folders is listed. Source files
    named such as ``007`` stay text.
    """
    found = spark.read.parquet(tables.hits).schema
    fields = [StructField(f.name, StringType()) if f.name == SOURCE else f for f in found.fields]
    hits = spark.read.schema(StructType(fields)).parquet(tables.hits)
    return hits if files is None else hits.where(F.col("_metadata.file_name").isin(files))


def _manifest(spark: SparkSession, tables: ArrivalTables) -> DataFrame:
    """(pass, file, source_file) for every reported file of the hit table."""
    schema = f"file string, {SOURCE} string, pass int"
    try:
        return spark.read.schema(schema).parquet(tables.manifest)
    except AnalysisException:  # no pass has ended yet
        return spark.createDataFrame([], schema)


def _hits_to_report(spark: SparkSession, tables: ArrivalTables, files: list[str]) -> DataFrame:
    return ingested_hits(spark, tables, files).select(
        SOURCE,
        "hit_id",
        "ip",
        "hit_time_gmt",
        "referrer",
        "product_list",
        "is_purchase",
        F.col("final_referral").alias("engine"),
        "keyword",
        F.col("total_revenue").alias(REVENUE),
    )


def _pair_sums(rows: DataFrame, *scope: str, amount: str = REVENUE) -> DataFrame:
    """Exact sums per engine and keyword (and ``scope``)."""
    return rows.groupBy(*scope, ENGINE, KEYWORD).agg(F.sum(amount).cast("decimal(28,2)").alias(amount))


def file_order() -> list[Column]:
    """Delivered files in the order of the time slices that their names state, then by name."""
    mark = "slice="
    at = F.instr(SOURCE, mark)
    return [F.when(at > 0, F.col(SOURCE).substr(at + len(mark), F.length(SOURCE))).asc_nulls_first(), F.col(SOURCE).asc_nulls_first()]


def _report_files(spark: SparkSession, tables: ArrivalTables, number: int, files: list[str], again: bool) -> None:
    """Replace the files' reports, log by how much that changes the totals, and add it to them."""
    hits = _hits_to_report(spark, tables, files)
    attributed = attribute(hits, scope=(SOURCE,), tie="hit_id").select(SOURCE, F.col("last_engine").alias(ENGINE), F.col("last_keyword").alias(KEYWORD), REVENUE)
    report = written(_pair_sums(attributed, SOURCE), "report")
    changes = report
    if again:
        # Less what earlier passes have added for these files.
        logged = spark.read.schema(report.schema).parquet(*[tables.of_pass("changes", n) for n in range(1, number)])
        logged = logged.join(report.select(SOURCE).distinct(), SOURCE, "left_semi")
        changes = _pair_sums(report.unionByName(logged.withColumn(REVENUE, -F.col(REVENUE))), SOURCE)
    changes.write.mode("overwrite").parquet(tables.of_pass("changes", number))
    totals = spark.read.parquet(tables.of_pass("changes", number)).drop(SOURCE)
    if number > 1:
        totals = totals.unionByName(spark.read.parquet(tables.of_pass("totals", number - 1)))
    _pair_sums(totals).write.mode("overwrite").parquet(tables.of_pass("totals", number))
    # A file's report is in many parts by now; gathered first, it becomes one file instead of one per task.
    (
        report.withColumn(REVENUE, F.col(REVENUE).cast("double"))
        .repartition(-(-len(files) // FILES_PER_TASK), SOURCE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SOURCE)
        .parquet(tables.reports)
    )


def _known_visitors(spark: SparkSession, tables: ArrivalTables, number: int) -> DataFrame:
    """Each visitor's last engine and keyword after pass ``number``: (visitor, engine, keyword)."""
    schema = "visitor struct<ip: string>, engine string, keyword string"
    if number == 0:
        return spark.createDataFrame([], schema)
    # Every FULL_VERSIONS passes a version holds all visitors; later ones only those seen.
    first = max(1, number - number % FULL_VERSIONS)
    versions = [spark.read.schema(schema).parquet(tables.of_pass("visitors", n)).withColumn("version", F.lit(n)) for n in range(first, number + 1)]
    every = reduce(DataFrame.unionByName, versions)
    return every.groupBy("visitor").agg(F.max_by(F.struct("engine", "keyword"), "version").alias("last")).select("visitor", "last.*")


def _carry_history(spark: SparkSession, tables: ArrivalTables, number: int, files: list[str]) -> None:
    """Report new deliveries with the history of all before them, and keep what visitors end with.

    Each file is attributed on its own first. Hits that find nothing in their own
    file take what their visitor brought along, which is one row per visitor
    and file.
    """
    hits = _hits_to_report(spark, tables, files)
    visitor = F.struct("ip").alias("visitor")
    place = F.struct(X.col(X.hit_time_number("hit_time_gmt")), "hit_time_gmt", "is_purchase", "referrer", "product_list")
    ends = hits.groupBy(SOURCE, visitor).agg(*[F.max_by(name, F.when(F.col(name).isNotNull(), place)).alias(name) for name in ("engine", "keyword")])
    ends = written(ends, "ends")
    known = written(_known_visitors(spark, tables, number - 1).join(ends.select("visitor").distinct(), "visitor", "left_semi"), "known")
    steps = known.withColumn("first", F.lit(True)).unionByName(ends.withColumn("first", F.lit(False)), allowMissingColumns=True)
    in_order = Window.partitionBy("visitor").orderBy(F.col("first").desc(), *file_order())

    def latest(name: str, frame: WindowSpec) -> Column:
        return F.last(name, ignorenulls=True).over(frame)

    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    brought = steps.select(SOURCE, "visitor", "first", latest("engine", earlier).alias("engine"), latest("keyword", earlier).alias("keyword")).where("not first").drop("first")
    own = attribute(hits, scope=(SOURCE,), tie="hit_id").groupBy(SOURCE, visitor, "last_engine", "last_keyword").agg(F.sum(REVENUE).alias(REVENUE))
    named = own.join(brought, [SOURCE, "visitor"])
    report = named.select(SOURCE, F.coalesce("last_engine", "engine").alias(ENGINE), F.coalesce("last_keyword", "keyword").alias(KEYWORD), REVENUE)
    _pair_sums(report, SOURCE).write.mode("overwrite").parquet(tables.of_pass("carried", number))

    last = Window.partitionBy("visitor").orderBy(F.col("first").desc(), *file_order()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = steps.select("visitor", latest("engine", last).alias("engine"), latest("keyword", last).alias("keyword")).distinct()
    if number % FULL_VERSIONS == 0:
        after = after.unionByName(_known_visitors(spark, tables, number - 1).join(ends.select("visitor").distinct(), "visitor", "left_anti"))
    after.write.mode("overwrite").parquet(tables.of_pass("visitors", number))


def refresh_reports(spark: SparkSession, tables: ArrivalTables) -> int:
    """Run a pass over the files of the hit table that no report has counted yet.

    Returns how many there were. The list of files, which Spark's own file index
    holds as well, is all that passes through the driver.
    """
    manifest = _manifest(spark, tables)
    names = [os.path.basename(unquote(path)) for path in ingested_hits(spark, tables).inputFiles()]
    present = spark.createDataFrame([(name,) for name in names], "file string")
    fresh = [r.file for r in present.join(manifest, "file", "left_anti").collect()]
    if not fresh:
        return 0
    number = _passes(spark, tables) + 1
    listed = written(ingested_hits(spark, tables, fresh).select(F.col("_metadata.file_name").alias("file"), SOURCE).distinct(), "listed")
    delivered_before = manifest.join(listed.select(SOURCE).distinct(), SOURCE, "left_semi")
    older = [r.file for r in present.join(delivered_before, "file", "left_semi").collect()]
    _report_files(spark, tables, number, [*fresh, *older], again=bool(older))
    _carry_history(spark, tables, number, fresh)
    # One small file, moved into place at once: with it the pass has happened.
    listed.coalesce(1).write.mode("overwrite").parquet(os.path.join(tables.manifest, f"pass={number}"))
    return len(fresh)


def file_reports(spark: SparkSession, tables: ArrivalTables) -> DataFrame:
    """The report table: one row per (source file, engine, keyword)."""
    schema = f"{SOURCE} string, {ENGINE} string, {KEYWORD} string, {REVENUE} double"
    with few_listing_tasks(spark):
        return spark.read.schema(schema).parquet(tables.reports).select(SOURCE, ENGINE, KEYWORD, REVENUE)


def _passes(spark: SparkSession, tables: ArrivalTables) -> int:
    return _manifest(spark, tables).agg(F.max("pass")).first()[0] or 0


def running_totals(spark: SparkSession, tables: ArrivalTables) -> DataFrame:
    """Revenue per engine and keyword over all files reported so far."""
    totals = spark.read.parquet(tables.of_pass("totals", _passes(spark, tables)))
    return totals.withColumn(REVENUE, F.col(REVENUE).cast("double"))


def carried_history_reports(spark: SparkSession, tables: ArrivalTables) -> DataFrame:
    """Reports per source file with a history that continues from the files before it."""
    reports = spark.read.parquet(*[tables.of_pass("carried", n) for n in range(1, _passes(spark, tables) + 1)])
    return _pair_sums(reports, SOURCE).withColumn(REVENUE, F.col(REVENUE).cast("double"))


def process_arrivals(spark: SparkSession, inbox: str, tables: ArrivalTables, catalog: EngineCatalog = DEFAULT_CATALOG,
                     options: dict[str, str] = TSV_READ_OPTIONS) -> DataFrame:
    """Ingest every file that arrived and report the new ones. Returns the report table."""
    query = start_ingest(spark, inbox, tables, catalog=catalog, options=options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    refresh_reports(spark, tables)
    return file_reports(spark, tables)


def watch_arrivals(spark: SparkSession, inbox: str, tables: ArrivalTables, *, poll_seconds: int = 30,
                   max_polls: int | None = None, catalog: EngineCatalog = DEFAULT_CATALOG) -> None:
    """Keep ingesting arriving files and refresh the reports after every
    committed micro-batch, until the stream stops (or ``max_polls`` polls).

    The stream itself runs in the JVM; this loop only waits and, when the
    stream reports a new batch, runs the report step for the new files.
    """
    query = start_ingest(spark, inbox, tables, available_now=False, trigger_seconds=poll_seconds, catalog=catalog)
    seen = -1
    polls = 0
    try:
        while max_polls is None or polls < max_polls:
            polls += 1
            if query.awaitTermination(poll_seconds):
                break
            fresh = [p["batchId"] for p in query.recentProgress if p["batchId"] > seen and p["numInputRows"] > 0]
            if fresh:
                seen = max(fresh)
                refresh_reports(spark, tables)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    # Files committed by the last batches before the stop.
    if seen >= 0:
        refresh_reports(spark, tables)


def main(argv: list[str] | None = None) -> int:
    """``arrivals.py <inbox> <state folder> [--once]``: run the arrival flow."""
    from clickcredit.session import apply_job_settings, build_session

    args = list(sys.argv[1:] if argv is None else argv)
    once = "--once" in args
    args = [a for a in args if a != "--once"]
    if len(args) != 2:
        print("usage: arrivals.py <inbox> <state folder> [--once]", file=sys.stderr)
        return 2
    spark = build_session(app_name="clickcredit-arrivals")
    apply_job_settings(spark)
    tables = ArrivalTables(args[1])
    try:
        if once:
            process_arrivals(spark, args[0], tables)
        else:
            watch_arrivals(spark, args[0], tables)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
