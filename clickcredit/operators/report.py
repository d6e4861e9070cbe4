"""Revenue reports over attributed hits.

All sums are exact decimal sums, cast to double only in the final column.
Zero-revenue groups and groups whose engine or keyword is NULL are kept:
unattributed revenue is part of the report. Aggregations are hash aggregates
with a partial (map-side) step, so a hot group never reaches one task as raw
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.session import shared_dir

ENGINE = "search_engine_domain"
KEYWORD = "search_keyword"
REVENUE = "revenue"

# Headings of the published report file.
DISPLAY_HEADINGS = ("Search Engine Domain", "Search Keyword", "Revenue")


def report_order() -> list[Column]:
    """Revenue descending, then engine and keyword ascending, NULLs first."""
    return [
        F.col(REVENUE).desc(),
        F.col(ENGINE).asc_nulls_first(),
        F.col(KEYWORD).asc_nulls_first(),
    ]


def revenue_by_search(
    attributed: DataFrame,
    scope: tuple[str, ...] | list[str] = (),
    *,
    last_engine: str = "last_engine",
    last_keyword: str = "last_keyword",
    revenue: str = "revenue",
) -> DataFrame:
    """Revenue per (scope, last-touch engine, last-touch keyword)."""
    return (
        attributed.groupBy(*scope, last_engine, last_keyword)
        .agg(F.sum(revenue).alias("_sum"))
        .select(
            *scope,
            F.col(last_engine).alias(ENGINE),
            F.col(last_keyword).alias(KEYWORD),
            F.col("_sum").cast("double").alias(REVENUE),
        )
    )


def rank_report(report: DataFrame) -> DataFrame:
    """The report in ranked order (a range-partitioned global sort)."""
    return report.orderBy(*report_order())


def preview(report: DataFrame, n: int = 50) -> DataFrame:
    """Top ``n`` rows of the ranked report with their rank.

    A distributed top-k (``TakeOrderedAndProject``); only ``n`` rows ever
    leave the executors, and the rank is numbered over those rows alone.
    """
    top = report.orderBy(*report_order()).limit(n)
    numbered = Window.orderBy(*report_order())
    return top.select(F.row_number().over(numbered).cast("int").alias("rank"), ENGINE, KEYWORD, REVENUE)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in a total order without moving them to one task.

    The rows are range-partitioned and sorted, then checkpointed to the shared
    folder so that partition contents are fixed. Each row's rank is its
    position inside its partition plus the sizes of all earlier partitions;
    the per-partition sizes are one row per partition and are broadcast, so the
    rows stay in order.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    ids = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ids = ids.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    )
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ranked = ids.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("int"))
    return ranked.drop("_mid", "_part", "_pos", "_offset")


def ranked(report: DataFrame) -> DataFrame:
    """Report rows with ``rank`` = 1, 2, ... in report order."""
    return global_rank(report, report_order()).select("rank", ENGINE, KEYWORD, REVENUE)


def revenue_by(attributed: DataFrame, column: str, alias: str, revenue: str = "revenue") -> DataFrame:
    """Revenue per value of one attributed column (NULL is one group)."""
    return attributed.groupBy(column).agg(F.sum(revenue).cast("double").alias(REVENUE)).select(
        F.col(column).alias(alias), REVENUE
    )


def with_share(report: DataFrame) -> DataFrame:
    """Add each row's share of the total revenue (NULL when the total is 0).

    Meant for reports with a bounded number of rows, such as one row per
    catalogue engine: the total is a window over the whole report.
    """
    # Added up as exact cents: doubles would leave a trace of a total that is 0.
    total = F.sum(F.col(REVENUE).cast("decimal(28,2)")).over(Window.partitionBy()).cast("double")
    return report.withColumn("share", F.when(total != 0, F.col(REVENUE) / total))


def visitor_key() -> Column:
    """Visitor identity for distinct counts; a NULL address is one visitor."""
    return F.struct(F.col("ip"))
