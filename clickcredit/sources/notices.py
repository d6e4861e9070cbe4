"""Storage notifications that announce delivered hit-log files.

A notification row holds ``records``: the objects announced, in message
order. Like the arrival trigger it replaces, a notification starts a report
run on its *first* record only. Notifications without records (test
messages) start nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions import expressions as X


def _first_record() -> Column:
    return F.get(F.col("records"), 0)


def decoded_key(key: Column) -> Column:
    """An object's name from its URL-encoded key: ``+`` is a space, ``%XX`` a UTF-8 byte.

    A key with a broken escape, or whose bytes aren't UTF-8, stays as written.
    """
    decoded = F.try_url_decode(key)
    # The decoder puts this character where bytes make no sense; a key can also name it.
    unreadable = F.regexp_count(decoded, F.lit("�")) > F.regexp_count(key, F.lit("(?i)�|%EF%BF%BD"))
    broken = key.rlike("%(?![0-9A-Fa-f]{2})") | decoded.isNull() | unreadable
    return F.when(broken, key).otherwise(decoded)


def input_paths(notices: DataFrame, scheme: str = "s3://") -> DataFrame:
    """(notice_id, input_path) for every notification with at least one
    record: ``s3://bucket/key`` of the first record, key still URL-encoded."""
    first = _first_record()
    return notices.filter(F.coalesce(F.size("records") > 0, F.lit(False))).select(
        "notice_id",
        F.concat(F.lit(scheme), first["bucket"], F.lit("/"), first["key"]).alias("input_path"),
    )


def announced_files(notices: DataFrame) -> DataFrame:
    """Distinct names of the objects announced as first records, as column ``file``."""
    return notices.select(decoded_key(_first_record()["key"]).alias("file")).dropna().distinct()


def announcement_days(notices: DataFrame) -> DataFrame:
    """(file, run_date): the UTC day on which each object was first announced as a first record."""
    announced = notices.select(decoded_key(_first_record()["key"]).alias("file"), "received_at").where("file is not null")
    first = announced.groupBy("file").agg(F.min("received_at").alias("first_received"))
    return first.select("file", F.expr(X.utc_day("first_received")).alias("run_date"))


def delivery_audit(notices: DataFrame, hits: DataFrame) -> DataFrame:
    """Every object that a notification or the hits name, with what both say of it.

    ``notices`` counts the notifications that list it, ``run_starts`` those
    whose first record names it, ``hit_rows`` its hits; ``first_received`` is
    when it was first announced. Both sides are counted before they meet.
    """
    keys = F.array_distinct(F.array_compact(F.transform("records", lambda record: decoded_key(record["key"]))))
    starts = F.col("object_key") == decoded_key(F.col("first"))
    listed = notices.select("received_at", _first_record()["key"].alias("first"), F.explode(keys).alias("object_key"))
    announced = listed.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("notices"), F.count(F.when(starts, 1)).alias("run_starts"), F.min("received_at").alias("first_received")
    )
    loaded = hits.groupBy(F.col("feed_file").alias("object_key")).agg(F.count(F.lit(1)).alias("hit_rows"))
    both = announced.unionByName(loaded, allowMissingColumns=True).groupBy("object_key")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0).cast("bigint")).alias(name)

    return both.agg(total("notices"), total("run_starts"), F.min("first_received").alias("first_received"), total("hit_rows"))
