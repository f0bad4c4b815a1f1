"""Alerts for carts left open, raised while the event stream runs.

Each batch of the stream is judged in one go, together with the carts that earlier batches left open.
What a batch finds out about its carts is kept beside the alerts, as one version per batch (see
:mod:`shoptrail.streaming.versions`), so a batch that is replayed after a stop repeats no alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.operators.events import distinct_events
from shoptrail.session import fresh_location
from shoptrail.sources.tables import EVENTS, table_path
from shoptrail.streaming import versions
from shoptrail.streaming.source import event_stream, for_each_batch, unseen

ADD, PURCHASE = 2, 3
ALERTS = "visit_id string, cookie_id string, alert_at timestamp_ntz, num_adds long"
CART = ["visit_id", "cookie_id"]
ARRIVAL = ["sequence_number", "event_type", "received_at"]
# The adds of a cart that is still open; null once it is settled: bought, or alerted already.
ADDS = "array<struct<sequence_number: int, event_type: int, received_at: timestamp_ntz>>"
CARTS = f"{ALERTS}, adds {ADDS}, {versions.BATCH} long"


def judge_carts(arrivals: DataFrame, clock: DataFrame, wait_minutes: int = 60) -> DataFrame:
    """One row per cart of ``arrivals``, its adds and purchases so far, at the time that ``clock`` holds.

    A cart is the events of a visit and cookie. It is due when ``wait_minutes`` have passed since its
    latest add arrived and no purchase has; arrivals at that very moment still count. ``alert_at`` is the
    first such moment before the clock, and ``num_adds`` counts the adds until then. Copies of an event
    change nothing.
    """
    cart = Window.partitionBy(*CART)
    in_order = Window.partitionBy(*CART, "event_type").orderBy("received_at")
    is_add, arrived = F.col("event_type") == ADD, F.col("received_at")
    due = arrived + F.make_dt_interval(mins=F.lit(wait_minutes))
    rows = (
        distinct_events(arrivals, ["cookie_id", "event_type", "received_at"])
        .withColumn("bought_at", F.min(F.when(~is_add, arrived)).over(cart))
        .withColumn("last_due", F.max(F.when(is_add, due)).over(cart))
        .withColumn("next_add", F.lead("received_at").over(in_order))
        .withColumn("num_adds", F.count("*").over(in_order))
        .join(F.broadcast(clock))
    )
    quiet = F.coalesce(F.col("next_add") > due, F.lit(True)) & F.coalesce(F.col("bought_at") > due, F.lit(True))
    alert = F.min(F.when(is_add & quiet & (due < F.col("clock")), F.struct(due.alias("at"), "num_adds")))
    is_open = F.col("bought_at").isNull() & (F.col("last_due") >= F.col("clock"))
    adds = F.collect_list(F.when(is_open, F.struct(*ARRIVAL)))
    judged = rows.groupBy(*CART).agg(alert.alias("alert"), adds.alias("adds"))
    still_open = F.col("alert").isNull() & (F.size("adds") > 0)
    return judged.select(
        *CART,
        F.col("alert.at").alias("alert_at"),
        F.col("alert.num_adds").alias("num_adds"),
        F.when(still_open, F.col("adds")).alias("adds"),
    )


def merge_alert_batch(batch: DataFrame, location: str, batch_id: int, wait_minutes: int = 60) -> None:
    """Append the alerts that fall due with one batch of raw events to the table at ``location``.

    The clock is the latest arrival of all events so far, whatever their type.
    """
    spark, root = batch.sparkSession, location.rstrip("/")
    latest = batch.agg(F.max("received_at").alias("clock"))
    versions.write_version(latest, f"{root}_clock", batch_id)
    clock = versions.all_versions(spark, f"{root}_clock", ["clock"], batch_id + 1).agg(F.max("clock").alias("clock"))

    arrivals = batch.where(F.col("event_type").isin(ADD, PURCHASE)).select(*CART, *ARRIVAL)
    known = versions.all_versions(spark, f"{root}_carts", [*CART, "adds"], batch_id)
    if known is not None:
        # Every batch judges all open carts anew, so those of the batch before are all there are.
        left_open = known.where(F.col(versions.BATCH) == batch_id - 1).select(*CART, F.inline("adds"))
        arrivals = unseen(arrivals, known.where("adds IS NULL"), CART).unionByName(left_open)
    versions.write_version(judge_carts(arrivals, clock, wait_minutes), f"{root}_carts", batch_id)

    judged = spark.read.schema(CARTS).parquet(f"{root}_carts").where(F.col(versions.BATCH) == batch_id)
    alerts = judged.where("alert_at IS NOT NULL").select(*CART, "alert_at", "num_adds")
    versions.write_version(alerts, location, batch_id)


def append_open_cart_alerts(
    events: DataFrame, location: str, checkpoint: str, wait_minutes: int = 60
) -> None:
    """Append the alerts of the stream ``events`` to the Parquet table at ``location``, each once, however
    often the stream is stopped and started again with the same ``checkpoint``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_alert_batch(batch, location, batch_id, wait_minutes)

    for_each_batch(events, merge, checkpoint)


def open_cart_alerts_stream_job(spark: SparkSession, path: str) -> DataFrame:
    """Stream the events under ``path`` into a table of open-cart alerts and return it."""
    root = fresh_location(spark, "open_cart_alerts_stream")
    append_open_cart_alerts(event_stream(spark, table_path(path, EVENTS)), f"{root}/alerts", f"{root}/_checkpoint")
    alerts = spark.read.schema(f"{ALERTS}, {versions.BATCH} long").parquet(f"{root}/alerts")
    return alerts.drop(versions.BATCH)


# --- The same result as plain SQL (DuckDB dialect) ------------------------------------------

OPEN_CART_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM visit_events),
due AS (
    SELECT DISTINCT visit_id, cookie_id, received_at + INTERVAL 60 MINUTE AS alert_at, received_at AS added
    FROM e WHERE event_type = 2 AND alert_at < (SELECT max(received_at) FROM e)
),
alerts AS (
    SELECT visit_id, cookie_id, min(alert_at) AS alert_at FROM due
    WHERE NOT EXISTS (
        SELECT 1 FROM e
        WHERE e.visit_id = due.visit_id AND e.cookie_id = due.cookie_id AND received_at <= alert_at
          AND (event_type = 3 OR event_type = 2 AND received_at > added)
    )
    GROUP BY 1, 2
)
SELECT a.*, count(*) AS num_adds
FROM alerts a JOIN e ON e.visit_id = a.visit_id AND e.cookie_id = a.cookie_id
WHERE event_type = 2 AND received_at <= alert_at
GROUP BY ALL
"""
