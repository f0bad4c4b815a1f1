"""Continuous jobs over the event stream, and their runs over a folder of tables.

Each ``*_job(spark, path)`` streams the ``visit_events`` files under ``path`` into tables kept
in a new folder under the cluster-shared work folder, runs until everything that has landed is
committed, and returns the resulting table. The building blocks take explicit locations, so a
scheduled deployment keeps one location and checkpoint per stream and simply runs again:
committed input is never read twice, and a stopped run resumes after its last batch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.calendar import event_date, hour_start
from shoptrail.plans.campaign_table import VISIT_SUMMARY_SQL
from shoptrail.session import fresh_location
from shoptrail.sources.tables import (
    EVENT_COLUMNS,
    EVENTS,
    Clickstream,
    load_clickstream,
    read_table,
    table_path,
)
from shoptrail.streaming import versions
from shoptrail.streaming.source import MAX_FILES, event_stream, for_each_batch, store_new_events
from shoptrail.streaming.visits import (
    compact_visit_summary,
    merge_visit_batch,
    product_stats_table,
    visit_summary_table,
)

COUNT_KEY = ["window_start", "event_type"]


def dedupe_events(events: DataFrame, output: str, checkpoint: str) -> None:
    """Add each distinct event of the stream ``events`` once to the Parquet table at ``output``,
    partitioned by event date and batch. A replayed batch replaces its own rows."""

    def store(batch: DataFrame, batch_id: int) -> None:
        store_new_events(batch, output, batch_id)

    for_each_batch(events, store, checkpoint)


def dedupe_events_stream_job(spark: SparkSession, path: str) -> DataFrame:
    """Stream the events under ``path`` into a deduplicated event table and return it."""
    root = fresh_location(spark, "dedupe_events_stream")
    stream = event_stream(spark, table_path(path, EVENTS))
    dedupe_events(stream, f"{root}/events", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/events").select(*EVENT_COLUMNS)


def merge_hourly_counts(
    batch: DataFrame, location: str, batch_id: int, max_delay_days: int = 7
) -> None:
    """Add one batch of distinct events to the hourly counts per event type at ``location``.

    Rows received more than ``max_delay_days`` after their event time are left out; every
    other row counts in the hour of its event time, however late it is. Only the hours and
    types the batch touches get a new version."""
    on_time = F.col("received_at") <= F.col("event_time") + F.make_dt_interval(
        F.lit(max_delay_days)
    )
    counts = (
        batch.where(on_time)
        .groupBy(hour_start("event_time").alias("window_start"), "event_type")
        .agg(F.count("*").alias("num_events"))
    )
    old = versions.current(batch.sparkSession, location, COUNT_KEY, ["num_events"], batch_id)
    if old is not None:
        counts = counts.unionByName(old.join(counts.select(*COUNT_KEY), COUNT_KEY, "left_semi"))
    merged = counts.groupBy(*COUNT_KEY).agg(F.sum("num_events").cast("long").alias("num_events"))
    versions.write_version(merged, location, batch_id)


def event_counts(
    events: DataFrame,
    location: str,
    checkpoint: str,
    max_delay_days: int = 7,
) -> None:
    """Keep hourly event counts per type at ``location`` current from the stream ``events``. The
    distinct events counted so far are kept beside it, so that no copy counts twice."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = store_new_events(batch, f"{location.rstrip('/')}_events", batch_id)
        merge_hourly_counts(new, location, batch_id, max_delay_days)

    for_each_batch(events, merge, checkpoint)


def event_counts_table(spark: SparkSession, location: str) -> DataFrame:
    """The current hourly counts kept at ``location``."""
    table = versions.current(spark, location, COUNT_KEY, ["num_events"])
    if table is None:
        raise FileNotFoundError(f"no event counts have been merged at {location}")
    return table


def event_counts_stream_job(spark: SparkSession, path: str) -> DataFrame:
    """Stream the events under ``path`` into hourly counts per event type and return them."""
    root = fresh_location(spark, "event_counts_stream")
    stream = event_stream(spark, table_path(path, EVENTS))
    event_counts(stream, f"{root}/counts", f"{root}/_checkpoint")
    return event_counts_table(spark, f"{root}/counts")


def keep_visit_tables(
    cs: Clickstream,
    landing: str,
    root: str,
    summary: bool = True,
    products: bool = True,
    max_files_per_trigger: int = MAX_FILES,
) -> None:
    """Merge every event file landed in ``landing`` and not merged before into the visit tables
    under ``root`` (see :func:`~shoptrail.streaming.visits.merge_visit_batch`)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge_visit_batch(cs, batch, root, batch_id, summary, products)
        finally:
            batch.unpersist()

    stream = event_stream(cs.spark, landing, max_files_per_trigger)
    for_each_batch(stream, merge, f"{root}/_checkpoint")


def _visit_stream(
    spark: SparkSession,
    path: str,
    name: str,
    summary: bool,
    products: bool,
    max_files_per_trigger: int = MAX_FILES,
) -> str:
    root = fresh_location(spark, name)
    keep_visit_tables(
        load_clickstream(spark, path),
        table_path(path, EVENTS),
        root,
        summary,
        products,
        max_files_per_trigger,
    )
    return root


def visit_summary_stream_job(spark: SparkSession, path: str) -> DataFrame:
    """Maintain the one-row-per-visit summary from the event stream under ``path``."""
    root = _visit_stream(spark, path, "visit_summary_stream", summary=True, products=False)
    return visit_summary_table(spark, root)


def product_stats_stream_job(spark: SparkSession, path: str) -> DataFrame:
    """Maintain the product funnel from the event stream under ``path``."""
    root = _visit_stream(spark, path, "product_stats_stream", summary=False, products=True)
    return product_stats_table(spark, root)


def visit_summary_upsert_job(spark: SparkSession, path: str, batches: int = 4) -> DataFrame:
    """Merge the event files under ``path`` into the visit summary in up to ``batches`` batches.

    Each merge looks through what is stored, so a backlog of many files is cheaper in a few large
    batches than file by file."""
    files = len(read_table(spark, path, EVENTS).inputFiles())
    per_batch = max(1, math.ceil(files / batches))
    root = _visit_stream(
        spark, path, "visit_summary_upsert", summary=True, products=False, max_files_per_trigger=per_batch
    )
    return visit_summary_table(spark, root)


def arrival_batches(events: DataFrame, count: int) -> list[DataFrame]:
    """``events`` cut into ``count`` stretches of equal length by the time at which they arrived.
    Rows without that time are in the first."""
    arrived = F.col("received_at")
    first, last = events.agg(F.min(arrived), F.max(arrived)).first()
    if first is None or first == last:
        return [events]
    starts = [first + (last - first) * i / count for i in range(1, count)]
    number = sum((F.coalesce(arrived >= F.lit(s), F.lit(False)).cast("int") for s in starts), F.lit(0))
    return [events.where(number == i) for i in range(count)]


def compact_visit_summary_job(spark: SparkSession, path: str, batches: int = 3) -> DataFrame:
    """Visits and purchases per day, read from a visit summary that was merged in several batches
    and then compacted."""
    cs = load_clickstream(spark, path)
    root = fresh_location(spark, "compact_visit_summary")
    for batch_id, batch in enumerate(arrival_batches(cs.events, batches)):
        merge_visit_batch(cs, batch, root, batch_id, products=False)
    compact_visit_summary(spark, root)
    return (
        visit_summary_table(spark, root)
        .groupBy(F.to_date("visit_start_time").alias("visit_date"))
        .agg(
            F.count("*").alias("num_visits"),
            F.count_if(F.col("purchase_flag") == 1).alias("purchases"),
        )
    )


# The final tables as plain SQL over the whole event table.
DEDUPE_EVENTS_STREAM_SQL = "SELECT DISTINCT * FROM visit_events"

EVENT_COUNTS_STREAM_SQL = """
SELECT CAST(date_trunc('hour', event_time) AS TIMESTAMP) AS window_start, event_type,
       CAST(count(*) AS BIGINT) AS num_events
FROM (SELECT DISTINCT * FROM visit_events) e
WHERE received_at <= event_time + INTERVAL 7 DAY
GROUP BY 1, 2
"""

VISITS_PER_DAY_SQL = f"""
SELECT CAST(visit_start_time AS DATE) AS visit_date, CAST(count(*) AS BIGINT) AS num_visits,
       CAST(count(*) FILTER (WHERE purchase_flag = 1) AS BIGINT) AS purchases
FROM ({VISIT_SUMMARY_SQL}) v
GROUP BY 1
"""
