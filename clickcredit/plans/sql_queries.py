"""The report produced through SQL: named stage views and SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.functions.sql_functions import (
    ENRICH_WITH_FUNCTIONS_SQL,
    REPORT_FROM_ATTRIBUTED_SQL,
    register_functions,
)
from clickcredit.operators.attribution import attribute
from clickcredit.operators.enrich import enrich_hits
from clickcredit.plans.job import attributed_hits, keyword_report
from clickcredit.sources.hitlog import read_hits

# Names under which the job's input and stages are queryable from SQL.
STAGE_VIEWS = ("marketing_data_tbl", "updated_hit_df", "updated_hit_df_with_keyword", "final_df")


def register_views(hits: DataFrame) -> dict[str, DataFrame]:
    """Register the input and each stage of the job as session views:
    ``marketing_data_tbl`` (hits), ``updated_hit_df`` (enriched hits),
    ``updated_hit_df_with_keyword`` (attributed hits) and ``final_df``
    (the report). Returns the DataFrames by view name."""
    attributed = attributed_hits(hits, keep=("hit_id",))
    stages = {
        "marketing_data_tbl": hits,
        "updated_hit_df": enrich_hits(hits),
        "updated_hit_df_with_keyword": attributed.selectExpr(
            "hit_id",
            "ip",
            "hit_time_gmt",
            "referrer",
            "engine AS final_referral",
            "revenue AS total_revenue",
            "last_engine AS last_final_referral",
            "last_keyword",
        ),
        "final_df": keyword_report(hits),
    }
    for name, df in stages.items():
        df.createOrReplaceTempView(name)
    return stages


def stage_views_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stage views over the hit table and return ``final_df``."""
    register_views(read_hits(spark, data_dir))
    return spark.sql("SELECT * FROM final_df")


def report_with_sql_functions(spark: SparkSession, hits: DataFrame, view: str = "hits_for_sql_report") -> DataFrame:
    """The report computed in SQL with the registered parser functions.

    Per-hit parsing and the grouping are SQL over session views; the
    last-touch step in between is the attribution operator, which splits hot
    visitors across tasks.
    """
    register_functions(spark)
    hits.createOrReplaceTempView(view)
    parsed = spark.sql(ENRICH_WITH_FUNCTIONS_SQL.format(source=view))
    attribute(parsed).createOrReplaceTempView(f"{view}_attributed")
    return spark.sql(REPORT_FROM_ATTRIBUTED_SQL.format(source=f"{view}_attributed"))


def sql_function_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four parser SQL functions and compute the report with them."""
    return report_with_sql_functions(spark, read_hits(spark, data_dir))
