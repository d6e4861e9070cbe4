"""The keyword performance job: hit-log files in, one ranked report file out.

    spark-submit --py-files clickcredit.zip clickcredit/plans/job.py <hit-log path> [...] <output folder>

Reads tab-separated hit logs with a header (every column a string, columns by
name), derives each hit's engine, keyword and purchase revenue, credits every
hit to its visitor's most recent engine and keyword, sums revenue per pair and
replaces the output folder with one comma-separated file, ranked by revenue,
under the headings ``Search Engine Domain``, ``Search Keyword``, ``Revenue``.

The plan counts the hits, then reads the five used columns, shuffles the hits once
(on the visitor, for the last-touch window) and aggregates with a map-side partial
step. Only a log long enough to hold hot visitors is read again, to find them. A purchase hit whose price is not a number
fails the run before anything is written.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from clickcredit.functions.catalog import DEFAULT_CATALOG, EngineCatalog
from clickcredit.operators.attribution import DEFAULT_POLICY, SkewPolicy, attribute
from clickcredit.operators.enrich import parse_search_and_revenue, with_purchase_flag
from clickcredit.operators.report import rank_report, revenue_by_search
from clickcredit.session import apply_job_settings, build_session
from clickcredit.sources.hitlog import read_hit_log
from clickcredit.sources.sinks import write_report


def attributed_hits(
    hits: DataFrame,
    catalog: EngineCatalog = DEFAULT_CATALOG,
    scope: tuple[str, ...] = (),
    keep: tuple[str, ...] = (),
    policy: SkewPolicy = DEFAULT_POLICY,
    **columns,
) -> DataFrame:
    """Hits with own engine, keyword, purchase flag and revenue plus the
    last-touch engine and keyword, attributed within ``scope`` and visitor.

    Only the purchase flag is computed before the shuffle on the visitor;
    engine, keyword and revenue are parsed after it. ``columns`` are passed
    on to :func:`~clickcredit.operators.attribution.attribute` (``seq``,
    ``copy_flag``, ...)."""
    tie = "hit_id" if "hit_id" in hits.columns else None
    wanted = list(dict.fromkeys([*keep, *scope, "ip", "hit_time_gmt", "referrer", "product_list"]))
    read = list(dict.fromkeys([*wanted, *([tie] if tie else [])]))
    flagged = with_purchase_flag(hits.select(*read, "event_list")).select(*read, "is_purchase")
    attributed = attribute(flagged, scope, parse=parse_search_and_revenue(catalog), policy=policy, tie=tie, **columns)
    return attributed.drop(*[c for c in read if c not in wanted])


def keyword_report(
    hits: DataFrame,
    catalog: EngineCatalog = DEFAULT_CATALOG,
    scope: tuple[str, ...] = (),
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Revenue per (scope, last-touch engine, last-touch keyword), unranked."""
    return revenue_by_search(attributed_hits(hits, catalog, scope, policy=policy), scope)


def run(spark: SparkSession, input_paths: str | list[str], output_folder: str,
        catalog: EngineCatalog = DEFAULT_CATALOG) -> DataFrame:
    """Run the job; returns the ranked report that was written."""
    report = keyword_report(read_hit_log(spark, input_paths), catalog)
    write_report(report, output_folder)
    return rank_report(report)


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2:
        print("usage: job.py <hit-log path> [<hit-log path> ...] <output folder>", file=sys.stderr)
        return 2
    spark = build_session()
    apply_job_settings(spark)
    try:
        run(spark, args[:-1], args[-1])
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
