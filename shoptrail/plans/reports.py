"""One-row reports that save their source tables and summarise them.

Each report combines several single-row figures. They are stacked with ``unionByName`` and
folded by one aggregate (``first`` non-NULL value per column), so no join or cross product is
needed to put them side by side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.ratios import pct, rounded_mean_units, units_to_double
from shoptrail.plans import behaviour, funnel, insights
from shoptrail.plans.campaign_table import (
    CAMPAIGN_TO_CART_SQL,
    VISIT_SUMMARY_SQL,
    campaign_to_cart,
    visit_summary,
)
from shoptrail.plans.funnel import product_category_stats, product_stats
from shoptrail.plans.insights import cart_item_count, exposed, unexposed
from shoptrail.session import fresh_location, saved_location
from shoptrail.sources.sinks import materialize, save_tables, saved_tables
from shoptrail.sources.tables import Clickstream, load_clickstream


def side_by_side(frames: list[DataFrame]) -> DataFrame:
    """Single-row frames with distinct columns combined into one row (a frame with no row
    contributes NULLs)."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    columns = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def digital_analysis_summary(cs: Clickstream) -> DataFrame:
    """Users, cookies per user, purchase events per visit, purchasing visits, and checkout
    abandonment (substring and exact page tests) in one row."""
    per_user = cs.users.dropDuplicates().groupBy("user_id").agg(F.count("*").alias("n"))
    users = per_user.agg(
        F.count("*").alias("num_users"),
        units_to_double(rounded_mean_units(F.sum("n"), F.count("*")), 0).alias("avg_cookies"),
    )
    totals = behaviour.behaviour_totals(cs)
    visits = totals.select(
        pct(F.col("purchase_events"), F.col("known_visits"), 2).alias(
            "percent_of_visits_with_purchase"
        ),
        pct(F.col("purchasing_visits"), F.col("known_visits"), 2).alias(
            "percent_of_purchasing_visits"
        ),
        pct(F.col("checkout_no_purchase"), F.col("all_visits"), 2).alias(
            "percent_checkout_visits_without_purchase"
        ),
        pct(F.col("exact_checkout_no_purchase"), F.col("all_visits"), 2).alias(
            "percent_exact_checkout_visits_without_purchase"
        ),
    )
    return side_by_side([users, visits])


def funnel_report(cs: Clickstream, stats: DataFrame, category_stats: DataFrame) -> DataFrame:
    """Leading products and average conversion rates from saved funnel tables."""
    frames = [
        funnel.top_product(cs, stats).withColumnRenamed("product", "top_product"),
        funnel.most_abandoned_product(cs, stats).withColumnRenamed(
            "product", "most_abandoned_product"
        ),
        funnel.best_view_to_purchase(cs, stats).withColumnRenamed(
            "product", "best_view_to_purchase_product"
        ),
        funnel.avg_view_to_cart_product(cs, stats).withColumnRenamed(
            "avg_conversion_rate", "avg_view_to_cart_product"
        ),
        funnel.avg_view_to_cart_category(cs, category_stats).withColumnRenamed(
            "avg_conversion_rate", "avg_view_to_cart_category"
        ),
        funnel.avg_cart_to_purchase_product(cs, stats).withColumnRenamed(
            "avg_conversion_rate", "avg_cart_to_purchase_product"
        ),
        funnel.avg_cart_to_purchase_category(cs, category_stats).withColumnRenamed(
            "avg_conversion_rate", "avg_cart_to_purchase_category"
        ),
    ]
    row = side_by_side(frames)
    return row.select(
        "top_product",
        "most_abandoned_product",
        "abandonment_rate",
        "best_view_to_purchase_product",
        "purchase_view_percentage",
        "avg_view_to_cart_product",
        "avg_view_to_cart_category",
        "avg_cart_to_purchase_product",
        "avg_cart_to_purchase_category",
    )


def product_funnel_build(cs: Clickstream, root: str) -> DataFrame:
    """Save the product and category funnel tables under ``root`` (in place of earlier ones) and
    report the leading products and average conversion rates from the saved tables."""
    saved = save_tables(
        {"product_stats": product_stats(cs), "product_category_stats": product_category_stats(cs)},
        root,
    )
    return funnel_report(cs, saved["product_stats"], saved["product_category_stats"])


def campaign_insights(table: DataFrame) -> DataFrame:
    """The twelve campaign insights from a campaign table in one row, from one pass: rows are
    first summed per (user, visit) — the grain of the cart-item means — then globally."""
    pf = F.col("purchase_flag")
    items = cart_item_count()
    per_visit = table.groupBy("user_id", "visit_id").agg(
        F.count("*").alias("rows"),
        F.count_if(exposed()).alias("exposed_rows"),
        F.count_if(pf == 1).alias("purchase_rows"),
        F.sum(F.when(pf == 1, exposed().cast("int"))).alias("purchase_exposed"),
        F.sum(F.when(pf == 1, (exposed() & (F.col("click") == 0)).cast("int"))).alias(
            "purchase_exposed_no_click"
        ),
        F.count_if(exposed() & (pf == 1)).alias("exposed_purchase"),
        F.count_if(exposed() & (pf == 0)).alias("exposed_no_purchase"),
        F.count_if(unexposed()).alias("unexposed_rows"),
        F.count_if(unexposed() & (pf == 1)).alias("unexposed_purchase"),
        F.sum(F.when(exposed(), items)).alias("exposed_items"),
        F.sum(F.when(unexposed(), items)).alias("unexposed_items"),
    )
    t = per_visit.agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).alias(c)  # counts are 0 without any visit
            for c in per_visit.columns
            if c not in ("user_id", "visit_id", "exposed_items", "unexposed_items")
        ],
        F.sum("exposed_items").alias("exposed_items"),
        F.count("exposed_items").alias("exposed_visits"),
        F.sum("unexposed_items").alias("unexposed_items"),
        F.count("unexposed_items").alias("unexposed_visits"),
    )
    c = F.col
    return t.select(
        c("rows").alias("num_visits"),
        c("exposed_rows").alias("visits_after_impression"),
        pct(c("exposed_rows"), c("rows"), 1).alias("percent_visits_after_impression"),
        c("purchase_rows").alias("purchase_after_visit"),
        pct(c("purchase_rows"), c("rows"), 1).alias("percent_purchase_after_visit"),
        pct(c("purchase_exposed"), c("purchase_rows"), 1).alias(
            "percent_of_purchases_after_impressions"
        ),
        pct(c("purchase_exposed_no_click"), c("purchase_rows"), 1).alias(
            "percent_of_purchases_after_impressions_no_clicks"
        ),
        pct(c("exposed_purchase"), c("exposed_rows"), 1).alias(
            "percent_visits_from_campaign_with_purchase"
        ),
        pct(c("exposed_no_purchase"), c("exposed_rows"), 1).alias(
            "percent_visits_from_campaign_no_purchase"
        ),
        pct(c("unexposed_purchase"), c("unexposed_rows"), 1).alias(
            "percent_visits_aside_campaign_with_purchase"
        ),
        units_to_double(rounded_mean_units(c("exposed_items"), c("exposed_visits")), 0).alias(
            "avg_cart_items_campaign"
        ),
        units_to_double(
            rounded_mean_units(c("unexposed_items"), c("unexposed_visits")), 0
        ).alias("avg_cart_items_non_campaign"),
        c("exposed_items").cast("long").alias("total_cart_items_campaign"),
        c("unexposed_items").cast("long").alias("total_cart_items_non_campaign"),
    )


def campaign_insights_report(cs: Clickstream, root: str) -> DataFrame:
    """Save the campaign table under ``root`` and report the twelve insights from it."""
    saved = save_tables({"campaign_to_cart": campaign_to_cart(cs)}, root)
    return campaign_insights(saved["campaign_to_cart"])


ANALYSIS_TABLES = {
    "product_stats": product_stats,
    "product_category_stats": product_category_stats,
    "campaign_to_cart": campaign_to_cart,
    "visit_summary": visit_summary,
}


def refresh_analysis_tables(cs: Clickstream, root: str) -> DataFrame:
    """Rebuild the tables that the funnel, insight and campaign analyses start from and save them
    together under ``root``; returns each table's name and number of rows.

    The analyses take a saved table in place of the events, for example
    ``top_product(cs, saved_table(spark, root, "product_stats"))``.
    """
    save_tables({name: analysis(cs) for name, analysis in ANALYSIS_TABLES.items()}, root)
    return saved_tables(cs.spark, root).select("table_name", "num_rows")


def digital_analysis_summary_saved(spark: SparkSession, path: str) -> DataFrame:
    """Compute the behaviour summary of the tables under ``path``, write it as a one-row table
    in the shared work folder and return the written table."""
    report = digital_analysis_summary(load_clickstream(spark, path))
    return materialize(report, fresh_location(spark, "digital_analysis_summary"))


def product_funnel_build_job(spark: SparkSession, path: str) -> DataFrame:
    """Build the funnel tables of the tables under ``path``, replacing those of an earlier run, and
    report from them. Later jobs find them at ``saved_location(spark, "product_funnel", path)``."""
    return product_funnel_build(
        load_clickstream(spark, path), saved_location(spark, "product_funnel", path)
    )


def campaign_insights_report_job(spark: SparkSession, path: str) -> DataFrame:
    """Build and save the campaign table of the tables under ``path`` and report from it."""
    return campaign_insights_report(
        load_clickstream(spark, path), saved_location(spark, "campaign_to_cart_report", path)
    )


def materialize_product_stats(spark: SparkSession, path: str) -> DataFrame:
    """Save ``product_stats`` of the tables under ``path`` to a new location in the shared
    work folder (failing if it exists) and return the rows read back."""
    stats = product_stats(load_clickstream(spark, path))
    return materialize(stats, fresh_location(spark, "product_stats"))


def product_stats_saved(spark: SparkSession, path: str) -> DataFrame:
    """Build ``product_stats`` of the tables under ``path``, save it for later queries at
    ``saved_location(spark, "product_stats", path)``, and return the saved table."""
    tables = {"product_stats": product_stats(load_clickstream(spark, path))}
    return save_tables(tables, saved_location(spark, "product_stats", path))["product_stats"]


def product_category_stats_saved(spark: SparkSession, path: str) -> DataFrame:
    """Build ``product_category_stats``, save it as a table, and return the saved table."""
    name = "product_category_stats"
    tables = {name: product_category_stats(load_clickstream(spark, path))}
    return save_tables(tables, saved_location(spark, name, path))[name]


def refresh_analysis_tables_job(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild and save the analysis tables of the tables under ``path``. Later jobs find them at
    ``saved_location(spark, "analysis", path)``."""
    return refresh_analysis_tables(
        load_clickstream(spark, path), saved_location(spark, "analysis", path)
    )


digital_analysis_summary_job = digital_analysis_summary_saved


# --- The same results as plain SQL over the five tables (DuckDB dialect) -------------------

DIGITAL_ANALYSIS_SUMMARY_SQL = f"""
SELECT
    (SELECT num_users FROM ({behaviour.USER_COUNT_SQL}) a) AS num_users,
    (SELECT avg_cookies FROM ({behaviour.AVG_COOKIES_PER_USER_SQL}) b) AS avg_cookies,
    (SELECT percent_of_visits_with_purchase FROM ({behaviour.PURCHASE_VISIT_PCT_SQL}) c)
        AS percent_of_visits_with_purchase,
    (SELECT percent_of_visits_with_purchase
        FROM ({behaviour.PURCHASE_VISIT_PCT_DISTINCT_SQL}) d) AS percent_of_purchasing_visits,
    (SELECT percent_checkout_visits_without_purchase
        FROM ({behaviour.CHECKOUT_ABANDON_PCT_SQL}) e) AS percent_checkout_visits_without_purchase,
    (SELECT percent_checkout_visits_without_purchase
        FROM ({behaviour.CHECKOUT_ABANDON_PCT_EXACT_SQL}) f)
        AS percent_exact_checkout_visits_without_purchase
"""

PRODUCT_FUNNEL_BUILD_SQL = f"""
SELECT
    (SELECT product FROM ({funnel.TOP_PRODUCT_SQL}) a) AS top_product,
    (SELECT product FROM ({funnel.MOST_ABANDONED_PRODUCT_SQL}) b) AS most_abandoned_product,
    (SELECT abandonment_rate FROM ({funnel.MOST_ABANDONED_PRODUCT_SQL}) c) AS abandonment_rate,
    (SELECT product FROM ({funnel.BEST_VIEW_TO_PURCHASE_SQL}) d)
        AS best_view_to_purchase_product,
    (SELECT purchase_view_percentage FROM ({funnel.BEST_VIEW_TO_PURCHASE_SQL}) e)
        AS purchase_view_percentage,
    (SELECT avg_conversion_rate FROM ({funnel.AVG_VIEW_TO_CART_PRODUCT_SQL}) f)
        AS avg_view_to_cart_product,
    (SELECT avg_conversion_rate FROM ({funnel.AVG_VIEW_TO_CART_CATEGORY_SQL}) g)
        AS avg_view_to_cart_category,
    (SELECT avg_conversion_rate FROM ({funnel.AVG_CART_TO_PURCHASE_PRODUCT_SQL}) h)
        AS avg_cart_to_purchase_product,
    (SELECT avg_conversion_rate FROM ({funnel.AVG_CART_TO_PURCHASE_CATEGORY_SQL}) i)
        AS avg_cart_to_purchase_category
"""


def _scalar(sql: str, column: str, alias: str | None = None) -> str:
    return f"(SELECT {column} FROM ({sql}) s) AS {alias or column}"


CAMPAIGN_INSIGHTS_REPORT_SQL = "SELECT " + ",\n    ".join(
    [
        _scalar(insights.VISIT_COUNT_SQL, "num_visits"),
        _scalar(insights.IMPRESSION_VISIT_SHARE_SQL, "visits_after_impression"),
        _scalar(insights.IMPRESSION_VISIT_SHARE_SQL, "percent_visits_after_impression"),
        _scalar(insights.PURCHASE_VISIT_SHARE_SQL, "purchase_after_visit"),
        _scalar(insights.PURCHASE_VISIT_SHARE_SQL, "percent_purchase_after_visit"),
        _scalar(
            insights.PURCHASES_AFTER_IMPRESSION_SQL, "percent_of_purchases_after_impressions"
        ),
        _scalar(
            insights.PURCHASES_AFTER_IMPRESSION_NO_CLICK_SQL,
            "percent_of_purchases_after_impressions_no_clicks",
        ),
        _scalar(insights.CAMPAIGN_CONVERSION_SQL, "percent_visits_from_campaign_with_purchase"),
        _scalar(insights.CAMPAIGN_NON_CONVERSION_SQL, "percent_visits_from_campaign_no_purchase"),
        _scalar(
            insights.NON_CAMPAIGN_CONVERSION_SQL, "percent_visits_aside_campaign_with_purchase"
        ),
        _scalar(insights.AVG_CART_ITEMS_CAMPAIGN_SQL, "avg_cart_items", "avg_cart_items_campaign"),
        _scalar(
            insights.AVG_CART_ITEMS_NON_CAMPAIGN_SQL,
            "avg_cart_items",
            "avg_cart_items_non_campaign",
        ),
        _scalar(
            insights.TOTAL_CART_ITEMS_CAMPAIGN_SQL,
            "total_num_purchases",
            "total_cart_items_campaign",
        ),
        _scalar(
            insights.TOTAL_CART_ITEMS_NON_CAMPAIGN_SQL,
            "total_num_purchases",
            "total_cart_items_non_campaign",
        ),
    ]
)

MATERIALIZE_SQL = funnel.PRODUCT_STATS_SQL
PRODUCT_STATS_SAVED_SQL = funnel.PRODUCT_STATS_SQL

REFRESH_ANALYSIS_TABLES_SQL = f"""
SELECT 'product_stats' AS table_name, count(*) AS num_rows FROM ({funnel.PRODUCT_STATS_SQL}) a
UNION ALL
SELECT 'product_category_stats', count(*) FROM ({funnel.PRODUCT_CATEGORY_STATS_SQL}) b
UNION ALL SELECT 'campaign_to_cart', count(*) FROM ({CAMPAIGN_TO_CART_SQL}) c
UNION ALL SELECT 'visit_summary', count(*) FROM ({VISIT_SUMMARY_SQL}) d
"""
