"""One lasting history of hits, loaded from hit-log files as they arrive.

Each hit is kept once, with a real timestamp, under the UTC day it happened on
however late its file came. Hits without a readable time have a table of their
own.

A stream first brings every file's rows into an arrivals table, each exactly
once. A load then adds the hits of files that no load has finished. The history
itself says which hits it holds, so a load that was stopped anywhere can run
again. Copies of a hit share its day, so only days that new files touch are
read, and of those only the hit's name. Copies are found by name and place alone;
whole hits move once, to the files of their day.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.functions import expressions as X
from clickcredit.session import few_listing_tasks, written
from clickcredit.sources.hitlog import HIT_LOG_COLUMNS, TSV_READ_OPTIONS
from clickcredit.streaming.arrivals import FILES_PER_BATCH, hit_log_stream

HISTORY_COLUMNS = ("hit_id", "hit_time", "hit_day", *[c for c in HIT_LOG_COLUMNS if c not in ("hit_id", "hit_time_gmt")])

PLACE = ("file", "row")  # where a hit stands in the arrivals table

_ARRIVED = ", ".join(f"{c} string" for c in HIT_LOG_COLUMNS) + ", hit_time timestamp, hit_day date"


@dataclass(frozen=True)
class HistoryTables:
    """Where the history and its state are kept, all below one shared folder."""

    root: str

    def _at(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def arrived(self) -> str:
        return self._at("arrived")

    @property
    def checkpoint(self) -> str:
        return self._at("_checkpoint")

    @property
    def hits(self) -> str:
        """The history, partitioned by ``hit_day``."""
        return self._at("hits")

    @property
    def untimed(self) -> str:
        """Hits whose time can't be read."""
        return self._at("untimed")

    @property
    def loaded(self) -> str:
        """Files of the arrivals table whose hits are in the history."""
        return self._at("loaded")


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, made empty if there is none yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _add(hits: DataFrame, path: str, *partition: str) -> None:
    # Files of a good size, though a day may need many and a late hit's day only one.
    hits.hint("rebalance", *partition).write.mode("append").option("compression", "zstd").partitionBy(*partition).parquet(path)


def _copies(hits: DataFrame, held: DataFrame) -> DataFrame:
    """Places of hits that are ``held`` already or stand at an earlier place too."""
    places = hits.select("hit_id", *PLACE)
    turn = F.row_number().over(Window.partitionBy("hit_id").orderBy(*PLACE))
    found = places.withColumn("turn", turn).join(held.select("hit_id", F.lit(True).alias("held")), "hit_id", "left")
    return written(found.where("turn > 1 or held").select(*PLACE).distinct(), "copies")


def add_arrived_hits(spark: SparkSession, tables: HistoryTables) -> int:
    """Add the hits of files that no load has finished; returns how many files there were."""
    arrived = spark.read.schema(_ARRIVED).parquet(tables.arrived)
    loaded = _table(spark, tables.loaded, "file string")
    present = spark.createDataFrame([(os.path.basename(unquote(path)),) for path in arrived.inputFiles()], "file string")
    fresh = present.join(loaded, "file", "left_anti").collect()
    if not fresh:
        return 0
    hits = arrived.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    hits = hits.where(F.col("file").isin([r.file for r in fresh]))
    days = [r.hit_day for r in hits.select("hit_day").distinct().collect() if r.hit_day]
    held = history(spark, tables).where(F.col("hit_day").isin(days)).select("hit_id").unionByName(untimed_hits(spark, tables).select("hit_id"))
    new = hits.join(_copies(hits, held), list(PLACE), "left_anti").drop(*PLACE)
    _add(new.where("hit_day is not null"), tables.hits, "hit_day")
    _add(new.where("hit_day is null").drop("hit_time", "hit_day"), tables.untimed)
    spark.createDataFrame([(r.file,) for r in fresh], "file string").coalesce(1).write.mode("append").parquet(tables.loaded)
    return len(fresh)


def load_arrivals(spark: SparkSession, inbox: str, tables: HistoryTables, options: dict[str, str] = TSV_READ_OPTIONS, files_per_trigger: int = FILES_PER_BATCH) -> int:
    """Bring all files that arrived below ``inbox`` into the history."""
    stream = hit_log_stream(spark, inbox, files_per_trigger, options).select(*HIT_LOG_COLUMNS)
    timed = stream.withColumn("hit_time", X.col(X.hit_timestamp("hit_time_gmt"))).withColumn("hit_day", X.col(X.utc_day("hit_time")))
    writer = timed.writeStream.format("parquet").option("path", tables.arrived).option("checkpointLocation", tables.checkpoint)
    with few_listing_tasks(spark):
        query = writer.option("compression", "zstd").trigger(availableNow=True).start()
    query.awaitTermination()
    return add_arrived_hits(spark, tables)


def history(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """Every hit with a readable time, once."""
    return _table(spark, tables.hits, _ARRIVED).select(*HISTORY_COLUMNS)


def untimed_hits(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """Every hit without a readable time, once, as delivered."""
    return _table(spark, tables.untimed, ", ".join(f"{c} string" for c in HIT_LOG_COLUMNS))
