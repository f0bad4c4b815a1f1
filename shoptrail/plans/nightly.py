"""Daily figures as they were reported each night, with later corrections beside them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoptrail.operators.events import distinct_events
from shoptrail.session import fresh_location
from shoptrail.sources.tables import EVENTS, read_table

FIGURES = ["num_events", "num_visits", "num_visitors", "num_purchase_visits"]
PURCHASE_TYPE = 3


def nightly_figures(events: DataFrame) -> DataFrame:
    """Per day and per night on which events of that day arrived: its figures as known that night.

    A visit or visitor counts from the first night that brought an event of theirs, so every night's
    figures are running totals of first arrivals, and all nights come out of one pass.
    """
    arrivals = (
        distinct_events(events, ["cookie_id", "event_type", "event_time", "received_at"])
        .groupBy(
            F.to_date("event_time").alias("event_date"),
            F.to_date("received_at").alias("report_date"),
            "visit_id",
            "cookie_id",
        )
        .agg(F.count(F.lit(1)).alias("n"), F.bool_or(F.col("event_type") == PURCHASE_TYPE).alias("bought"))
    )
    day = ["event_date", "report_date"]
    counted = F.array(
        *(
            F.struct(figure.alias("figure"), F.col(who).alias("who"))
            for figure, who in [
                (F.lit("num_visits"), "visit_id"),
                (F.lit("num_visitors"), "cookie_id"),
                (F.when(F.col("bought"), F.lit("num_purchase_visits")), "visit_id"),
            ]
        )
    )
    first_seen = (
        arrivals.select(*day, F.inline(counted))
        .where("figure IS NOT NULL")
        .groupBy("event_date", "figure", "who")
        .agg(F.min("report_date").alias("report_date"))
        .groupBy(*day, "figure")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    new = arrivals.groupBy(*day).agg(F.sum("n").alias("n")).withColumn("figure", F.lit("num_events"))
    so_far = Window.partitionBy("event_date").orderBy("report_date")  # one row per night
    return (
        new.unionByName(first_seen)
        .groupBy(*day)
        .agg(*(F.sum(F.when(F.col("figure") == name, F.col("n")).otherwise(0)).alias(name) for name in FIGURES))
        .select(*day, *(F.sum(name).over(so_far).alias(name) for name in FIGURES))
    )


def publish_nightly_figures(events: DataFrame, location: str, through: date | None = None) -> None:
    """Add the figures of every night not published yet, up to the night of ``through``, to the table at
    ``location``.

    Each night has a folder of its own that appears when it is complete and isn't written again. After a
    stop, the next run publishes exactly the missing nights. Only days that got new events are read.
    """
    night = F.to_date("received_at")
    arrived = events if through is None else events.where(night <= F.lit(through))
    published = published_figures(events.sparkSession, location)
    received = arrived.groupBy(night.alias("report_date")).agg(F.min(F.to_date("event_time")).alias("oldest"))
    if published is not None:
        received = received.join(published.select("report_date").distinct(), "report_date", "left_anti")
    nights = received.collect()  # one row per night
    if not nights:
        return
    touched = arrived.where(F.to_date("event_time") >= F.lit(min(n.oldest for n in nights)))
    (
        nightly_figures(touched)
        .where(F.col("report_date").isin([n.report_date for n in nights]))
        .repartition("report_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(location)
    )


def published_figures(spark: SparkSession, location: str) -> DataFrame | None:
    """All reports at ``location``, or None before the first."""
    try:
        table = spark.read.parquet(location)
    except AnalysisException:
        return None
    return table.select("event_date", F.col("report_date").cast("date").alias("report_date"), *FIGURES)


def nightly_figures_job(spark: SparkSession, path: str) -> DataFrame:
    """The reports of all nights on which events under ``path`` arrived, from a table saved for them."""
    location = fresh_location(spark, "nightly_figures")
    events = read_table(spark, path, EVENTS)
    publish_nightly_figures(events, location)
    found = published_figures(spark, location)
    return nightly_figures(events) if found is None else found


# --- The same result as plain SQL (DuckDB dialect) ------------------------------------------

NIGHTLY_FIGURES_SQL = """
WITH e AS (
    SELECT DISTINCT *, CAST(event_time AS DATE) AS event_date, CAST(received_at AS DATE) AS night
    FROM visit_events
),
nights AS (SELECT DISTINCT event_date, night AS report_date FROM e)
SELECT event_date, report_date, count(*) AS num_events, count(DISTINCT visit_id) AS num_visits,
       count(DISTINCT cookie_id) AS num_visitors,
       count(DISTINCT visit_id) FILTER (event_type = 3) AS num_purchase_visits
FROM nights JOIN e USING (event_date)
WHERE night <= report_date
GROUP BY 1, 2
"""
