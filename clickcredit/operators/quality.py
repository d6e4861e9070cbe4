"""Checks on the delivered hit log: repeats, missing visitors, unreadable
times, missing referrers and prices that would stop a report run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions import expressions as X


def bad_amounts(hits: DataFrame) -> DataFrame:
    """Hits whose first product price is present but not a number, with
    whether they are purchases (those would fail a report run) and the price
    field exactly as written."""
    flagged = hits.select(
        "hit_id",
        "feed_file",
        X.col(X.purchase_flag("event_list")).alias("is_purchase"),
        X.col(X.price_field("product_list")).alias("price_field"),
        X.col(X.price_is_valid("product_list")).alias("_valid"),
    )
    return flagged.filter(~F.col("_valid")).drop("_valid")


def quality_by_file(hits: DataFrame) -> DataFrame:
    """One validation row per feed file.

    Aggregated in two partial-combined steps, per (file, hit_id) and then per
    file, so the distinct hit count needs no separate distinct pass.
    """
    no_referrer = F.col("referrer").isNull() | (F.trim(F.col("referrer")) == "")
    per_hit = hits.select(
        "feed_file",
        "hit_id",
        F.col("ip").isNull().cast("int").alias("_null_ip"),
        (~X.col(X.is_epoch_seconds("hit_time_gmt"))).cast("int").alias("_bad_time"),
        no_referrer.cast("int").alias("_no_ref"),
        X.col(X.purchase_flag("event_list")).alias("_purchase"),
        (~X.col(X.price_is_valid("product_list"))).cast("int").alias("_bad_price"),
    ).withColumn("_bad_price_purchase", F.col("_bad_price") * F.col("_purchase"))
    counted = ["_null_ip", "_bad_time", "_no_ref", "_purchase", "_bad_price", "_bad_price_purchase"]
    by_hit = per_hit.groupBy("feed_file", "hit_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(c) for c in counted]
    )
    names = ["null_ip", "bad_time", "no_referrer", "purchases", "bad_price", "bad_price_purchases"]
    return by_hit.groupBy("feed_file").agg(
        F.sum("_rows").cast("bigint").alias("hit_rows"),
        F.count(F.lit(1)).alias("distinct_hits"),
        *[F.sum(c).cast("bigint").alias(n) for c, n in zip(counted, names)],
    )
