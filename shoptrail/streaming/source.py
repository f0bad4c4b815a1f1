"""The event stream: raw event files read with their declared schema, and stream runs.

Events arrive as Parquet files in a landing folder, roughly in ``received_at`` order; a row can
arrive days after its ``event_time`` and can be delivered twice (copies are identical rows).
Every stream here runs with ``availableNow``: it processes whatever has landed, records its
progress in a checkpoint under the cluster-shared work folder, and stops; the next run resumes
exactly after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.calendar import event_date
from shoptrail.sources.tables import EVENT_COLUMNS, EVENTS_SCHEMA
from shoptrail.streaming import versions

SOURCE_FILE = "source_file"
# Files read per micro-batch at most, so that a long backlog is worked off in steps.
MAX_FILES = 1000


def event_stream(
    spark: SparkSession, location: str, max_files_per_trigger: int = MAX_FILES
) -> DataFrame:
    """Stream the event files at ``location`` (a folder of Parquet files, or one file) with the
    declared seven columns and the file each row came from; a file with other column types fails
    the batch. ``max_files_per_trigger`` bounds each micro-batch."""
    folder, _, name = location.rstrip("/").rpartition("/")
    # The file source takes a single file only as a pattern; this one matches just that name.
    return (
        spark.readStream.schema(EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .parquet(f"{folder}/{{{name}}}")
        .select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))
    )


def require_columns(batch: DataFrame) -> None:
    """Fail if a file of ``batch`` lacks one of the declared columns.

    Such a column reads as NULL throughout, so only files with a column that is all NULL have their
    own schema looked at.
    """
    empty = reduce(or_, (F.count(c) == 0 for c in EVENT_COLUMNS))
    for (path,) in batch.groupBy(SOURCE_FILE).agg(empty.alias("gap")).where("gap").drop("gap").collect():
        missing = {*EVENT_COLUMNS} - {*batch.sparkSession.read.parquet(unquote(path)).columns}
        if missing:
            raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")


def unseen(rows: DataFrame, stored: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``key`` is not among ``stored``; NULL equals NULL."""
    if stored is None:
        return rows
    same = reduce(and_, (rows[c].eqNullSafe(stored[c]) for c in key))
    return rows.join(stored, same, "left_anti")


def store_new_events(batch: DataFrame, location: str, batch_id: int) -> DataFrame:
    """Add the distinct events of ``batch`` that no earlier batch brought to the event table at
    ``location``, and return them.

    A copy is an identical row, so it has the same event date: only the stored dates that occur in
    the batch are read. However late a row lands, it is kept, and its copies are recognised.
    """
    events = batch.select(*EVENT_COLUMNS).dropDuplicates().withColumn("event_date", event_date("event_time"))
    dates = [r[0] for r in events.select("event_date").distinct().collect()]
    same_dates = F.col("event_date").isin(*(d for d in dates if d)) | F.col("event_date").isNull()
    columns = [*EVENT_COLUMNS, "event_date"]
    stored = versions.all_versions(batch.sparkSession, location, columns, batch_id, same_dates)
    versions.write_version(unseen(events, stored, EVENT_COLUMNS), location, batch_id, ["event_date"])
    return stored_batch(batch.sparkSession, location, batch_id)


def stored_batch(spark: SparkSession, location: str, batch_id: int) -> DataFrame:
    """The events that batch ``batch_id`` brought to the event table at ``location``."""
    schema = T.StructType([*EVENTS_SCHEMA.fields, T.StructField(versions.BATCH, T.LongType())])
    return spark.read.schema(schema).parquet(location).where(F.col(versions.BATCH) == batch_id).select(*EVENT_COLUMNS)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over everything that has landed, resuming from ``checkpoint``, and wait
    until it has committed it all."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Feed each micro-batch of ``stream`` with its batch id to ``handler`` until all landed
    input is processed. A batch that failed is replayed with the same id and rows."""
    run_available(stream.writeStream.foreachBatch(handler), checkpoint)
