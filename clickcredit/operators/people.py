"""The people behind hits, found through the cookies and accounts seen with them.

An address is a poor visitor: many people share one, and one person comes from
several. A cookie and an account that were seen together belong to one person,
and so do all that a chain of such sightings joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.operators.components import components
from clickcredit.operators.report import ENGINE, KEYWORD, REVENUE

PERSON = "person"


def people(sightings: DataFrame) -> DataFrame:
    """(hit_id, person) for each sighting with a cookie or an account.

    ``sightings`` holds ``hit_id``, ``cookie_id`` and ``account_id``. A person is
    named by the smallest of their identifiers: cookies are the even numbers,
    accounts the odd ones. A hit_id seen twice is joined to one of its people.
    """
    number = "decimal(20,0)"  # holds twice any bigint
    seen = sightings.select(
        "hit_id",
        (F.col("cookie_id").cast(number) * 2).cast(number).alias("cookie"),
        (F.col("account_id").cast(number) * 2 + 1).cast(number).alias("account"),
    )
    joined = components(seen, "cookie", "account")
    named = seen.select("hit_id", F.coalesce("cookie", "account").alias("node")).where("node is not null")
    found = named.join(joined, "node", "left").groupBy("hit_id")
    return found.agg(F.min(F.coalesce("component", "node")).alias(PERSON))


def with_people(hits: DataFrame, sightings: DataFrame) -> DataFrame:
    """Hits with the person behind them; ``ip`` stays only where nobody is known.

    The two columns together name the visitor, so attribution within
    ``person`` follows people and, for all other hits, addresses.
    """
    known = hits.join(people(sightings), "hit_id", "left")
    return known.withColumn("ip", F.when(F.col(PERSON).isNull(), F.col("ip")))


def revenue_and_reach(attributed: DataFrame) -> DataFrame:
    """Visitors and revenue per credited engine and keyword; ``attributed`` names visitors by person and ip."""
    pair = [F.col("last_engine").alias(ENGINE), F.col("last_keyword").alias(KEYWORD)]
    by_visitor = attributed.groupBy(*pair, PERSON, "ip").agg(F.sum(REVENUE).alias(REVENUE))
    return by_visitor.groupBy(ENGINE, KEYWORD).agg(F.count(F.lit(1)).alias("visitors"), F.sum(REVENUE).cast("double").alias(REVENUE))
