"""Reading hit logs and the other input tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from clickcredit.operators.enrich import USED_COLUMNS

# Columns of a delivered hit-log feed file, in the feed's usual order. A
# streaming read needs the full schema up front; batch reads take the names
# from each file's header instead.
HIT_LOG_COLUMNS = (
    "hit_id",
    "hit_time_gmt",
    "date_time",
    "ip",
    "user_agent",
    "geo_city",
    "geo_region",
    "geo_country",
    "pagename",
    "page_url",
    "event_list",
    "product_list",
    "referrer",
    "feed_file",
)

HIT_LOG_SCHEMA = StructType([StructField(name, StringType(), True) for name in HIT_LOG_COLUMNS])

# Options for the tab-separated feed: a header row, no quoting (feed values
# are written raw), every column a string, an empty cell read as NULL.
TSV_READ_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "inferSchema": "false",
    "quote": "\u0000",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


class MissingColumnsError(ValueError):
    """The hit log lacks a column that the report reads."""


def require_columns(df: DataFrame, required=USED_COLUMNS) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"hit log is missing column(s): {', '.join(missing)}")
    return df


def read_hit_log(spark: SparkSession, path: str | list[str], required=USED_COLUMNS) -> DataFrame:
    """Read tab-separated hit-log files with a header into string columns.

    Columns are bound by header name, so the given paths may order them
    differently; a column that only some have is NULL for the others. The
    files of one path (a folder or pattern) share a header: one that disagrees
    fails the read instead of being silently misaligned. Fails at once when a
    column the report reads is absent from a path.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.options(**TSV_READ_OPTIONS).option("enforceSchema", "false")
    by_header: dict[tuple[str, ...], list[str]] = {}
    for one in paths:
        header = require_columns(reader.csv(one), required).columns
        by_header.setdefault(tuple(header), []).append(one)
    parts = [reader.csv(same) for same in by_header.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hit log stored as a Parquet table (every column a string)."""
    return require_columns(read_table(spark, data_dir, "hits"))
