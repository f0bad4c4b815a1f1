"""Unique visitors over any range of dates, from a small saved table of daily sketches.

A sketch stands for the set of a day's cookies in bounded space, and sketches of several days can be
merged without counting anyone twice. New events only add sketches of their own: merging a cookie in
again changes nothing, so late and repeated rows, and a load that ran twice, do no harm.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.session import fresh_location
from shoptrail.sources.tables import EVENTS, read_table

# 2**16 registers: a standard error of about 0.4%, in up to 64 KB a day.
SKETCH_SIZE = 16
PERIODS = (1, 7, 28)


def add_daily_visitors(events: DataFrame, location: str) -> None:
    """Add the visitors of ``events`` (event_time, cookie_id) to the daily table at ``location``. Neither
    earlier events nor the sketches of earlier loads are read."""
    (
        events.groupBy(F.to_date("event_time").alias("visit_date"))
        .agg(F.hll_sketch_agg("cookie_id", F.lit(SKETCH_SIZE)).alias("visitors"))
        .write.mode("append")
        .parquet(location)
    )


def unique_visitors(spark: SparkSession, location: str, start: date, end: date) -> float:
    """The estimated number of different visitors from ``start`` to ``end``, both included."""
    days = spark.read.parquet(location).where(F.col("visit_date").between(F.lit(start), F.lit(end)))
    found = days.agg(F.hll_sketch_estimate(F.hll_union_agg("visitors"))).first()[0]
    return float(found or 0)


def rolling_unique_visitors(spark: SparkSession, location: str) -> DataFrame:
    """Estimated unique visitors of each date, and of the 7 and 28 days that end with it.

    Reads the daily table at ``location`` only. Dates without visitors have a row too. Every day's sketch
    is copied to the dates whose periods it lies in, so the work depends on the number of days alone.
    """
    table = spark.read.parquet(location)
    daily = table.groupBy("visit_date").agg(F.hll_union_agg("visitors").alias("visitors"))
    bounds = table.agg(F.min("visit_date").alias("first"), F.max("visit_date").alias("last"))
    dates = bounds.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("visit_date"))
    ahead = F.sequence(F.lit(0), F.lit(max(PERIODS) - 1))
    reached = daily.select("visitors", F.explode(ahead).alias("age"), F.col("visit_date").alias("seen")).select(
        "visitors", "age", F.date_add("seen", F.col("age")).alias("visit_date")
    )
    estimates = [
        F.coalesce(
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("visitors")))).cast("double"),
            F.lit(0.0),
        ).alias(f"visitors_{days}d")
        for days in PERIODS
    ]
    return dates.join(reached, "visit_date", "left").groupBy("visit_date").agg(*estimates)


def rolling_unique_visitors_job(spark: SparkSession, path: str) -> DataFrame:
    """Rolling unique visitors of the events under ``path``, from a daily table saved for them."""
    location = fresh_location(spark, "daily_visitors")
    add_daily_visitors(read_table(spark, path, EVENTS), location)
    return rolling_unique_visitors(spark, location)
