"""Load a backlog of hit-log files whose headers list the columns in different orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickcredit.operators.enrich import USED_COLUMNS
from clickcredit.sources.hitlog import HIT_LOG_COLUMNS, MissingColumnsError

# Tab-separated, with values that hold a tab, a quote or a line break in double quotes.
QUOTED_TSV = {"sep": "\t", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every file below ``path``: (file, header).

    Spark's tasks read the lines, however many files there are.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    # Row numbers ascend with the lines of a block.
    first = lines.where("_metadata.file_block_start = 0").select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("row"))
    return first.groupBy("file").agg(F.min_by("value", "row").alias("header"))


def load_backlog(spark: SparkSession, path: str, target: str, columns: tuple[str, ...] = HIT_LOG_COLUMNS, required: tuple[str, ...] = USED_COLUMNS) -> DataFrame:
    """Load all files below ``path`` into one table of string columns at ``target``.

    Each value goes where its own file's header says. Files with the same header
    are read together. An empty cell is NULL, and so is a column that a file
    lacks; a file that lacks a ``required`` one fails the load before anything
    is written.
    """
    orders = file_headers(spark, path).groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    parts = [spark.createDataFrame([], StructType([StructField(c, StringType()) for c in columns]))]
    for header, files in orders:
        names = [name.strip('"') for name in header.removeprefix("﻿").rstrip("\r").split("\t")]
        missing = [name for name in required if name not in names]
        if missing:
            raise MissingColumnsError(f"{files[0]} is missing column(s): {', '.join(missing)}")
        schema = StructType([StructField(name, StringType()) for name in names])
        table = spark.read.schema(schema).options(**QUOTED_TSV).option("header", "true").csv(files)
        parts.append(table.select(*[c for c in columns if c in names]))
    reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
