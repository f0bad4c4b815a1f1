"""Loading raw visit events into a clean event table partitioned by event date.

Raw event files land in a folder. Each load reads only the files not yet committed (a stream
with ``availableNow`` and a checkpoint), with the declared schema, so a file with other column
types, or without one of them, fails the load rather than being coerced. Per batch, rows are deduplicated, checked
against the page and event-code dimensions, and split: valid rows go to the clean table,
partitioned by ``event_date``; invalid rows go once, with their reason, to a quarantine table.
A row delivered again in a later batch is recognised by an anti-join with the clean rows of the
same event dates only (the date partitions are pruned). Both tables are written as one version
per batch, so a replayed batch rewrites the same files and a rerun leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.functions.calendar import event_date
from shoptrail.operators.events import EVENT_KEY
from shoptrail.plans.quality import invalid_reason
from shoptrail.session import fresh_location
from shoptrail.sources.tables import (
    EVENT_COLUMNS,
    EVENTS,
    EVENTS_SCHEMA,
    Clickstream,
    load_clickstream,
    table_path,
)
from shoptrail.streaming import versions
from shoptrail.streaming.source import event_stream, for_each_batch, require_columns, unseen

CLEAN_FOLDER = "clean"
_BATCH_FIELD = T.StructField(versions.BATCH, T.LongType())
QUARANTINE_FOLDER = "quarantine"


def _earlier(spark: SparkSession, location: str, columns, batch_id: int) -> DataFrame | None:
    stored = versions.all_versions(spark, location, columns, before=batch_id)
    return None if stored is None else stored.drop(versions.BATCH)


def ingest_batch(cs: Clickstream, batch: DataFrame, root: str, batch_id: int) -> None:
    """Split one batch of raw events into clean and quarantined rows under ``root``."""
    spark = cs.spark
    fresh = batch.select(*EVENT_COLUMNS).dropDuplicates().withColumn(
        "event_date", event_date("event_time")
    )
    checked = invalid_reason(cs, fresh).persist()
    try:
        clean_at = f"{root}/{CLEAN_FOLDER}"
        valid = checked.where(F.col("reason").isNull()).drop("reason")
        earlier = _earlier(spark, clean_at, [*EVENT_KEY, "event_date"], batch_id)
        if earlier is not None:
            dates = [r[0] for r in valid.select("event_date").distinct().collect()]
            seen = earlier.where(F.col("event_date").isin(dates))
            valid = unseen(valid, seen, [*EVENT_KEY, "event_date"])
        versions.write_version(
            valid.select(*EVENT_COLUMNS, "event_date"), clean_at, batch_id, ["event_date"]
        )

        quarantine_at = f"{root}/{QUARANTINE_FOLDER}"
        invalid = checked.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")
        rejected = _earlier(spark, quarantine_at, [*EVENT_COLUMNS, "reason"], batch_id)
        if rejected is not None:
            invalid = unseen(invalid, rejected, EVENT_COLUMNS)
        versions.write_version(invalid, quarantine_at, batch_id)
    finally:
        checked.unpersist()


def ingest_events(cs: Clickstream, landing: str, root: str) -> None:
    """Load every event file in ``landing`` not loaded before into the tables under ``root``;
    the checkpoint under ``root`` records which files are done."""

    def load(batch: DataFrame, batch_id: int) -> None:
        require_columns(batch)
        ingest_batch(cs, batch, root, batch_id)

    for_each_batch(event_stream(cs.spark, landing), load, f"{root}/_checkpoint")


CLEAN_SCHEMA = T.StructType(
    [*EVENTS_SCHEMA.fields, T.StructField("event_date", T.DateType()), _BATCH_FIELD]
)
QUARANTINE_SCHEMA = T.StructType(
    [*EVENTS_SCHEMA.fields, T.StructField("reason", T.StringType()), _BATCH_FIELD]
)


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """The clean event table under ``root``: seven event columns plus ``event_date``."""
    table = spark.read.schema(CLEAN_SCHEMA).parquet(f"{root}/{CLEAN_FOLDER}")
    return table.select(*EVENT_COLUMNS, "event_date")


def quarantined_events(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined rows under ``root`` with their reason (none when every row was valid)."""
    table = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/{QUARANTINE_FOLDER}")
    return table.select(*EVENT_COLUMNS, "reason")


def ingest_visit_events_job(spark: SparkSession, path: str) -> DataFrame:
    """Load the raw events under ``path`` into a new clean table and return it."""
    cs = load_clickstream(spark, path)
    root = fresh_location(spark, "ingest_visit_events")
    ingest_events(cs, table_path(path, EVENTS), root)
    return clean_events(spark, root)


# The clean table as plain SQL: each distinct valid row once, with its event date.
INGEST_VISIT_EVENTS_SQL = """
SELECT DISTINCT e.*, CAST(e.event_time AS DATE) AS event_date
FROM visit_events e
WHERE e.page_id IN (SELECT page_id FROM page_hierarchy)
  AND e.event_type IN (SELECT event_type FROM event_identifier)
"""
