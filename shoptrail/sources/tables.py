"""The five input tables, their declared schemas and loading."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USERS = "shop_users"
EVENTS = "visit_events"
PAGES = "page_hierarchy"
EVENT_TYPES = "event_identifier"
CAMPAIGNS = "campaign_identifier"

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("cookie_id", T.StringType()),
        T.StructField("start_date", T.TimestampNTZType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.StringType()),
        T.StructField("cookie_id", T.StringType()),
        T.StructField("page_id", T.IntegerType()),
        T.StructField("event_type", T.IntegerType()),
        T.StructField("sequence_number", T.IntegerType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.IntegerType()),
        T.StructField("page_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
    ]
)

EVENT_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
    ]
)

CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    USERS: USERS_SCHEMA,
    EVENTS: EVENTS_SCHEMA,
    PAGES: PAGES_SCHEMA,
    EVENT_TYPES: EVENT_TYPES_SCHEMA,
    CAMPAIGNS: CAMPAIGNS_SCHEMA,
}

EVENT_COLUMNS = [f.name for f in EVENTS_SCHEMA.fields]


@dataclass(frozen=True)
class Clickstream:
    """The shop's clickstream: one fact table and four dimensions, all lazy DataFrames.

    ``users`` maps cookies to registered users (it grows with the data and may hold repeated
    rows and cookies claimed by several users); ``events`` holds one row per delivered event;
    ``pages``, ``event_types`` and ``campaigns`` are small, fixed dimensions.
    """

    users: DataFrame
    events: DataFrame
    pages: DataFrame
    event_types: DataFrame
    campaigns: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.events.sparkSession

    def with_events(self, events: DataFrame) -> Clickstream:
        """The same clickstream over another event table (a batch, a stream, a filtered slice)."""
        return Clickstream(self.users, events, self.pages, self.event_types, self.campaigns)


def table_path(path: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference; a mismatching file fails)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(path, name))


def load_clickstream(spark: SparkSession, path: str) -> Clickstream:
    """Load the five tables from ``path``, a folder holding one ``<table>.parquet`` each."""
    return Clickstream(
        users=read_table(spark, path, USERS),
        events=read_table(spark, path, EVENTS),
        pages=read_table(spark, path, PAGES),
        event_types=read_table(spark, path, EVENT_TYPES),
        campaigns=read_table(spark, path, CAMPAIGNS),
    )


def clickstream_from_rows(
    spark: SparkSession,
    users: list | None = None,
    events: list | None = None,
    pages: list | None = None,
    event_types: list | None = None,
    campaigns: list | None = None,
) -> Clickstream:
    """Build a clickstream from Python rows (tuples in schema order); for tests and examples."""

    def frame(rows, schema):
        return spark.createDataFrame(rows or [], schema)

    return Clickstream(
        users=frame(users, USERS_SCHEMA),
        events=frame(events, EVENTS_SCHEMA),
        pages=frame(pages, PAGES_SCHEMA),
        event_types=frame(event_types, EVENT_TYPES_SCHEMA),
        campaigns=frame(campaigns, CAMPAIGNS_SCHEMA),
    )
