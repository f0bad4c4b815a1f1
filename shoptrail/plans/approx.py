"""Approximate figures: distinct visitors, heavy-hitter pages and visit-length quantiles.

Distinct counts use HyperLogLog++ sketches merged across partitions (``approx_count_distinct``),
so repeated rows cannot change them and no distinct values are shuffled. Quantiles use Spark's
mergeable percentile sketch. Page counts are few (one per page), so heavy hitters are counted
exactly with partial aggregation; only the page views themselves are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.calendar import month_start
from shoptrail.operators.events import PAGE_VIEW, distinct_events, with_event_names
from shoptrail.plans.runner import on_tables
from shoptrail.sources.tables import Clickstream

QUANTILES = [0.5, 0.9, 0.99]


def approx_monthly_unique_visitors(cs: Clickstream, rsd: float = 0.007) -> DataFrame:
    """Estimated distinct cookies and visits per calendar month of event time; ``rsd`` is the
    sketch's relative standard deviation (0.007 keeps 2% at 3.5 standard deviations)."""
    events = cs.events.select("cookie_id", "visit_id", month_start("event_time").alias("m"))
    return events.groupBy(F.col("m").alias("month_date")).agg(
        F.approx_count_distinct("cookie_id", rsd).cast("double").alias("approx_cookies"),
        F.approx_count_distinct("visit_id", rsd).cast("double").alias("approx_visits"),
    )


def approx_top_pages(cs: Clickstream, min_share: float = 0.01) -> DataFrame:
    """Pages with at least ``min_share`` of all page views (page views of a non-NULL page,
    each event once), with their view counts."""
    views = with_event_names(
        cs, distinct_events(cs.events.where(F.col("page_id").isNotNull()), ["page_id", "event_type"])
    ).where(F.col("event_name") == PAGE_VIEW)
    counts = views.groupBy("page_id").agg(F.count("*").alias("views"))
    # One row per page: the total over all pages is a window over a page-sized table.
    total = F.sum("views").over(Window.partitionBy())
    shares = counts.withColumn("total", total)
    heavy = shares.where(F.col("views") >= F.lit(min_share) * F.col("total"))
    return heavy.select("page_id", F.col("views").cast("double").alias("approx_views"))


def approx_visit_length_quantiles(cs: Clickstream, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of events per visit and of visit duration
    in seconds (rank error at most 1/``accuracy`` of the visits)."""
    events = distinct_events(cs.events, ["event_time"])
    per_visit = events.groupBy("visit_id").agg(
        F.count("*").cast("double").alias("events"),
        (
            F.timestamp_diff("MICROSECOND", F.min("event_time"), F.max("event_time")).cast(
                "double"
            )
            / F.lit(1_000_000.0)
        ).alias("duration_seconds"),
    )
    sketches = per_visit.agg(
        F.percentile_approx("events", QUANTILES, accuracy).alias("events"),
        F.percentile_approx("duration_seconds", QUANTILES, accuracy).alias("duration_seconds"),
    )
    rows = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(q).alias("quantile"),
            F.col(metric)[i].cast("double").alias("value"),
        )
        for metric in ("events", "duration_seconds")
        for i, q in enumerate(QUANTILES)
    ]
    return sketches.select(F.inline(F.array(*rows)))


approx_monthly_unique_visitors_job = on_tables(approx_monthly_unique_visitors)
approx_top_pages_job = on_tables(approx_top_pages)
approx_visit_length_quantiles_job = on_tables(approx_visit_length_quantiles)


# --- Exact counterparts (DuckDB dialect) that the estimates are checked against ------------

EXACT_MONTHLY_UNIQUE_VISITORS_SQL = """
SELECT CAST(date_trunc('month', event_time) AS TIMESTAMP) AS month_date,
       count(DISTINCT cookie_id) AS cookies, count(DISTINCT visit_id) AS visits
FROM visit_events GROUP BY 1
"""

EXACT_PAGE_VIEWS_SQL = """
SELECT page_id, count(*) AS views, sum(count(*)) OVER () AS total
FROM (SELECT DISTINCT e.* FROM visit_events e
      JOIN event_identifier ei ON e.event_type = ei.event_type
      WHERE ei.event_name = 'Page View' AND e.page_id IS NOT NULL) v
GROUP BY page_id
"""

EXACT_VISIT_LENGTHS_SQL = """
SELECT visit_id, CAST(count(*) AS DOUBLE) AS events,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000.0 AS duration_seconds
FROM (SELECT DISTINCT * FROM visit_events) e GROUP BY visit_id
"""
