"""The hit parsers as session SQL functions, and the job's stages as views.

``register_functions`` defines four SQL functions of one string argument,
usable on any table and inside window functions:

* ``gen_searchengine_udf(referrer)``  -> engine domain or NULL
* ``generate_keyword_udf(referrer)``  -> search keyword or NULL
* ``is_purchase_event(event_list)``   -> 1 or 0
* ``gen_revenue(product_list)``       -> first product's price; NULL when the
  price field is not a number

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN expr``), not
Python UDFs: Spark inlines their bodies, taken from the same expression
builders as the DataFrame operators, into the plan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickcredit.functions import expressions as X
from clickcredit.functions.catalog import DEFAULT_CATALOG, EngineCatalog

FUNCTION_NAMES = ("gen_searchengine_udf", "generate_keyword_udf", "is_purchase_event", "gen_revenue")


def function_definitions(catalog: EngineCatalog = DEFAULT_CATALOG) -> dict[str, str]:
    """``CREATE TEMPORARY FUNCTION`` statements by function name."""
    return {
        "gen_searchengine_udf": (
            "CREATE OR REPLACE TEMPORARY FUNCTION gen_searchengine_udf(referral_string STRING) "
            f"RETURNS STRING RETURN {X.search_engine('referral_string', catalog)}"
        ),
        "generate_keyword_udf": (
            "CREATE OR REPLACE TEMPORARY FUNCTION generate_keyword_udf(referral_string STRING) "
            f"RETURNS STRING RETURN {X.search_keyword('referral_string', catalog)}"
        ),
        "is_purchase_event": (
            "CREATE OR REPLACE TEMPORARY FUNCTION is_purchase_event(event_list STRING) "
            f"RETURNS INT RETURN {X.purchase_flag('event_list')}"
        ),
        "gen_revenue": (
            "CREATE OR REPLACE TEMPORARY FUNCTION gen_revenue(product_list STRING) "
            f"RETURNS {X.MONEY} RETURN {X.product_price('product_list')}"
        ),
    }


def register_functions(spark: SparkSession, catalog: EngineCatalog = DEFAULT_CATALOG) -> tuple[str, ...]:
    """Register the four parser functions in the session; returns their names."""
    for statement in function_definitions(catalog).values():
        spark.sql(statement)
    return FUNCTION_NAMES


# The report written in SQL over the parser functions. Per-hit parsing and the
# final grouping are SQL; the last-touch columns come from the attribution
# operator (registered as the view it reads), which splits hot visitors.
ENRICH_WITH_FUNCTIONS_SQL = """
SELECT hit_id, ip, hit_time_gmt, referrer, product_list, event_list,
       gen_searchengine_udf(referrer) AS engine,
       generate_keyword_udf(referrer) AS keyword,
       is_purchase_event(event_list) AS is_purchase,
       CASE WHEN is_purchase_event(event_list) = 1
            THEN coalesce(gen_revenue(product_list),
                          raise_error('purchase hit has a malformed price'))
            ELSE CAST(0 AS DECIMAL(18,2)) END AS revenue
FROM {source}
"""

REPORT_FROM_ATTRIBUTED_SQL = """
SELECT last_engine AS search_engine_domain,
       last_keyword AS search_keyword,
       CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM {source}
GROUP BY last_engine, last_keyword
"""
