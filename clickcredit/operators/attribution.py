"""Last-touch attribution: carry each visitor's most recent search engine and
keyword forward in time.

A visitor is every hit with one ``ip`` value (NULL is one visitor), optionally
within a *scope* such as the feed file. Hits of a visitor are ordered by
:func:`hit_order`. The engine and the keyword are carried independently: a
later on-site search replaces the keyword but keeps the engine. History
includes the current hit, never expires and is not reset by a purchase.

Most visitors are small, and one window per visitor does the work: a single hash
shuffle and a sort. A shared proxy address, however, can own a large share of all
hits, and a window partition can't be split. The hits of such hot visitors are
therefore partitioned by range over visitor and full hit order, so a timeline
spans as many tasks as its length asks for, whatever its times are. A window
runs within each part; what a part ends with is handed on to the parts behind it
(a prefix scan over one small row per part). Both ways give the same result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions import expressions as X
from clickcredit.session import written

T_NUM = "_t_num"
VKEY = "_visitor"
PART = "_part"
TIE = "_tie"

_ORDER_FIELDS = (T_NUM, "hit_time_gmt", "is_purchase", "referrer", "product_list")


def hit_order() -> list[Column]:
    """Hit order within a visitor, each key ascending with NULLs first: the
    time as a whole number, the time as text, the purchase flag (so a
    same-second search precedes the purchase), the referrer, the product list.
    Hits tied on all of these have the same engine and keyword."""
    return [F.col(field).asc_nulls_first() for field in _ORDER_FIELDS]


@dataclass(frozen=True)
class SkewPolicy:
    """A visitor with more than ``min_hot_rows`` hits is hot; hot visitors'
    hits are cut into parts of about ``part_rows``."""

    min_hot_rows: int = 2_000_000
    part_rows: int = 500_000


DEFAULT_POLICY = SkewPolicy()


class Timeline(NamedTuple):
    """Hits and the columns that name the stretch of a timeline a task sees at once."""

    hits: DataFrame
    stretch: list[str]


def timelines(
    hits: DataFrame,
    keys: tuple[str, ...] | list[str] = ("ip",),
    *,
    parse: Callable[[DataFrame], DataFrame] | None = None,
    policy: SkewPolicy | None = DEFAULT_POLICY,
    tie: str | None = None,
) -> list[Timeline]:
    """Hits arranged for windows over visitors: one table, or two if some visitors are hot.

    ``hits`` needs the columns of the hit order but for the time as a number.
    ``parse`` adds per-hit columns. It is applied after the shuffle on the
    visitor: the referrer is a sort key and crosses the shuffle anyway, so
    parsing there adds no shuffle bytes and spreads over every partition.
    ``tie`` names a column that may part hits which are equal in hit order.

    Counts the rows, and the hits per visitor only if one could be hot.
    """
    # The visitor as one never-NULL key: struct equality treats NULL fields as equal.
    visitor = F.struct(*[F.col(k) for k in keys])
    base = hits.withColumn(T_NUM, X.col(X.hit_time_number("hit_time_gmt"))).withColumn(VKEY, visitor)
    parse = parse or (lambda df: df)
    cold = Timeline(parse(base.repartition(VKEY)), [VKEY])
    if policy is None or hits.count() <= policy.min_hot_rows:
        return [cold]
    counts = base.groupBy(VKEY).agg(F.count(F.lit(1)).alias("hits"))
    hot = written(counts.where(F.col("hits") > policy.min_hot_rows), "hot-visitors")
    n_hot = hot.agg(F.sum("hits")).first()[0]
    if n_hot is None:
        return [cold]
    # At most one hot visitor per ``min_hot_rows`` hits: 500,000 short keys for 10^12 hits, safe to broadcast.
    hot = F.broadcast(hot.select(VKEY))
    ordered = parse(base.withColumn(TIE, F.col(tie) if tie else F.lit(None)).join(hot, VKEY, "left_semi"))
    ordered = ordered.repartitionByRange(-(-n_hot // policy.part_rows), VKEY, *hit_order(), TIE)
    parts = written(ordered.withColumn(PART, F.spark_partition_id()).drop(TIE), "hot-timelines")
    return [Timeline(parse(base.join(hot, VKEY, "left_anti").repartition(VKEY)), [VKEY]), Timeline(parts, [VKEY, PART])]


def carried(timeline: Timeline, values: dict[str, Column], *, within: tuple[str, ...] = (), before: bool = False) -> Timeline:
    """Add the latest non-NULL state of each value at every hit.

    The hit's own value counts, unless ``before`` asks for the state before the
    hit. ``within`` keeps hits of a visitor apart that differ in these columns.
    """
    hits, stretch = timeline
    running = Window.partitionBy(*stretch, *within).orderBy(*hit_order()).rowsBetween(Window.unboundedPreceding, -int(before))
    local = hits.withColumns({name: F.last(value, ignorenulls=True).over(running) for name, value in values.items()})
    if PART not in stretch:
        return Timeline(local, stretch)
    # What each part ends with, combined before its shuffle, and what all parts before it hand on.
    group = F.struct(*[F.col(c) for c in within]) if within else F.lit(0)
    place = F.struct(*[F.col(field) for field in _ORDER_FIELDS])
    ends = hits.groupBy(*stretch, group.alias("_group")).agg(
        *[F.max_by(value, F.when(value.isNotNull(), place)).alias(f"_end_{name}") for name, value in values.items()]
    )
    earlier = Window.partitionBy(VKEY, "_group").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(*stretch, "_group", *[F.last(f"_end_{name}", ignorenulls=True).over(earlier).alias(f"_from_{name}") for name in values])
    joined = local.withColumn("_group", group).join(handed, [*stretch, "_group"], "left")
    joined = joined.withColumns({name: F.coalesce(name, f"_from_{name}") for name in values})
    return Timeline(joined.drop("_group", *[f"_from_{name}" for name in values]), stretch)


def _numbered(timeline: Timeline, seq: str) -> Timeline:
    """Add 1 + the number of the visitor's hits strictly before each hit."""
    hits, stretch = timeline
    ranked = hits.withColumn(seq, F.rank().over(Window.partitionBy(*stretch).orderBy(*hit_order())).cast("bigint"))
    if PART in stretch:
        earlier = Window.partitionBy(VKEY).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
        sizes = hits.groupBy(*stretch).agg(F.count(F.lit(1)).alias("_n"))
        skipped = sizes.select(*stretch, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_skipped"))
        ranked = ranked.join(skipped, stretch).withColumn(seq, F.col(seq) + F.col("_skipped")).drop("_skipped")
    return Timeline(ranked, stretch)


def together(parts: list[Timeline]) -> DataFrame:
    """All hits of the timelines as one table, without the columns that arranged them."""
    tables = [part.hits.drop(T_NUM, VKEY, PART) for part in parts]
    return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])


def attribute(
    df: DataFrame,
    scope: tuple[str, ...] | list[str] = (),
    *,
    seq: str | None = None,
    copy_flag: str | None = None,
    parse: Callable[[DataFrame], DataFrame] | None = None,
    within: tuple[str, ...] = (),
    policy: SkewPolicy | None = DEFAULT_POLICY,
    tie: str | None = None,
) -> DataFrame:
    """Add last-touch columns to hits.

    ``df`` needs ``ip``, ``hit_time_gmt``, ``is_purchase``, ``referrer``,
    ``product_list``, the scope columns, and ``engine`` and ``keyword`` unless
    ``parse`` adds them (see :func:`timelines`, also for ``tie``). Adds
    ``last_engine`` and ``last_keyword`` (the latest non-NULL engine and
    keyword at or before each hit), optionally ``seq`` (1 + the number of the
    visitor's hits strictly before this one) and ``copy_flag`` (true for the
    second and later copies of a repeated ``hit_id``).

    ``within`` (for example the feed file) adds a second, narrower attribution
    from the same shuffle: ``last_engine_within`` and ``last_keyword_within``
    come from the visitor's hits that share this hit's ``within`` values.
    """
    touch = {"engine": F.col("engine"), "keyword": F.col("keyword")}

    def add(timeline: Timeline) -> Timeline:
        if seq:
            timeline = _numbered(timeline, seq)
        timeline = carried(timeline, {f"last_{name}": value for name, value in touch.items()})
        if within:
            timeline = carried(timeline, {f"last_{name}_within": value for name, value in touch.items()}, within=within)
        if copy_flag:
            by_id = Window.partitionBy(*timeline.stretch).orderBy(*hit_order(), F.col("hit_id").asc_nulls_first())
            is_copy = F.coalesce(F.lag("hit_id").over(by_id) == F.col("hit_id"), F.lit(False))
            timeline = Timeline(timeline.hits.withColumn(copy_flag, is_copy), timeline.stretch)
        return timeline

    # Ranks need hits that are equal in hit order in one part.
    parts = timelines(df, [*scope, "ip"], parse=parse, policy=policy, tie=None if seq else tie)
    return together([add(part) for part in parts])
