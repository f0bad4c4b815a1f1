"""Visit-level tables kept current batch by batch: the visit summary and the product funnel.

A batch of events may hold new visits, late rows of old visits and repeated deliveries. Each
batch is merged in four steps, all distributed:

1. its distinct rows are checked against the stored events of the visits it touches (a
   semi-join by ``visit_id``), so only rows never seen before are kept and appended to the
   event store as this batch's version;
2. every touched visit is recomputed from all of its rows, stored and new, never incremented;
3. the recomputed visits' summary rows are written as this batch's version of the summary
   table, which leaves the rows of untouched visits as they were;
4. the product funnel moves by the difference between the touched visits' contributions after
   and before the batch, so a late purchase turns the visit's earlier adds from not purchased
   into purchased; only the touched products get a new version.

Each step reads only versions older than the batch, so replaying a batch rewrites the same
rows (see :mod:`shoptrail.streaming.versions`). The event store is partitioned by event date, and
a small table keeps the dates on which each visit has events. Stored rows are looked up on those
dates only, so the events read per batch follow the batch, not the history, however long a visit
lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.calendar import event_date
from shoptrail.operators.events import EVENT_KEY
from shoptrail.plans.campaign_table import VISIT_COLUMNS, visit_summary
from shoptrail.plans.funnel import COUNT_COLUMNS, visit_key_counts
from shoptrail.sources.tables import EVENT_COLUMNS, Clickstream
from shoptrail.streaming import versions
from shoptrail.streaming.source import stored_batch

EVENTS_FOLDER = "events"
DAYS_FOLDER = "visit_days"
SUMMARY_FOLDER = "visit_summary"
PRODUCTS_FOLDER = "product_totals"

VISIT_DAY = ["visit_id", "event_date"]
PRESENCE_COLUMNS = ["abandoned_visits", "purchasing_visits"]
PRODUCT_TOTALS = [*COUNT_COLUMNS, *PRESENCE_COLUMNS]


def _folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def stored_rows(
    spark: SparkSession, root: str, visits: DataFrame, before: int
) -> DataFrame | None:
    """The stored events of ``visits`` (visit_id) from batches older than ``before``; None while
    nothing is stored. Reads only the event dates on which these visits have any."""
    days = versions.all_versions(spark, _folder(root, DAYS_FOLDER), VISIT_DAY, before)
    if days is None:
        return None
    of_visits = days.join(visits, "visit_id", "left_semi").select("event_date").distinct()
    dates = [r["event_date"] for r in of_visits.collect()]  # at most one per calendar day
    on_dates = F.col("event_date").isin(dates) | F.col("event_date").isNull()
    store = _folder(root, EVENTS_FOLDER)
    stored = versions.all_versions(spark, store, EVENT_COLUMNS, before, where=on_dates)
    return stored.drop(versions.BATCH).join(visits, "visit_id", "left_semi")


def _merge_events(
    spark: SparkSession, batch: DataFrame, root: str, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Store the batch's never-seen rows and the days of its visits; return (stored rows of the
    touched visits before the batch, all rows of the touched visits after it)."""
    fresh = batch.select(*EVENT_COLUMNS).dropDuplicates()
    fresh = fresh.withColumn("event_date", event_date("event_time"))
    prior = stored_rows(spark, root, fresh.select("visit_id").distinct(), batch_id)
    if prior is None:
        prior = fresh.select(*EVENT_COLUMNS).limit(0)
    prior = prior.checkpoint()
    new = fresh.join(prior.select(*EVENT_KEY), EVENT_KEY, "left_anti")
    store = _folder(root, EVENTS_FOLDER)
    versions.write_version(new, store, batch_id, partition_by=["event_date"])
    # Read back, so that the steps after this one don't look for the new rows again.
    new = stored_batch(spark, store, batch_id)
    days = new.select("visit_id", event_date("event_time").alias("event_date")).distinct()
    versions.write_version(days, _folder(root, DAYS_FOLDER), batch_id)
    return prior, prior.unionByName(new)


def _product_contributions(cs: Clickstream, events: DataFrame, sign: int) -> DataFrame:
    """Per product, ``sign`` times the funnel counts and visit presences of ``events``."""
    per_key = visit_key_counts(cs.with_events(events), "product_id").where(
        F.col("product_id").isNotNull()
    )
    bought = F.col("visit_purchases")
    adds = F.col("adds")
    return per_key.groupBy("product_id").agg(
        (F.sum("views") * sign).alias("num_page_views"),
        (F.sum(adds) * sign).alias("num_times_added_to_cart"),
        (F.sum(F.when(~bought, adds).otherwise(0)) * sign).alias("num_times_not_purchased"),
        (F.sum(F.when(bought, adds).otherwise(0)) * sign).alias("num_times_purchased"),
        (F.count_if("visit_abandoned") * sign).alias("abandoned_visits"),
        (F.count_if("visit_purchases") * sign).alias("purchasing_visits"),
    )


def _merge_products(
    cs: Clickstream, prior: DataFrame, after: DataFrame, root: str, batch_id: int
) -> None:
    products = _folder(root, PRODUCTS_FOLDER)
    parts = [_product_contributions(cs, after, 1), _product_contributions(cs, prior, -1)]
    old = versions.current(cs.spark, products, ["product_id"], PRODUCT_TOTALS, before=batch_id)
    delta = parts[0].unionByName(parts[1])
    touched = delta.select("product_id").distinct()
    if old is not None:
        parts.append(old.join(touched, "product_id", "left_semi"))
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    totals = combined.groupBy("product_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in PRODUCT_TOTALS]
    )
    versions.write_version(totals, products, batch_id)


def merge_visit_batch(
    cs: Clickstream,
    batch: DataFrame,
    root: str,
    batch_id: int,
    summary: bool = True,
    products: bool = True,
) -> None:
    """Merge one batch of raw events into the visit tables kept under ``root``.

    ``cs`` supplies the fixed dimensions and the users table; ``batch`` holds raw event rows in
    any order, with repeats. Batches must be merged in increasing ``batch_id``; merging a batch
    again (after a failure or by mistake) is idempotent.
    """
    prior, after = _merge_events(cs.spark, batch, root, batch_id)
    if summary:
        rows = visit_summary(cs.with_events(after))
        versions.write_version(rows, _folder(root, SUMMARY_FOLDER), batch_id)
    if products:
        _merge_products(cs, prior, after, root, batch_id)


def compact_visit_summary(spark: SparkSession, root: str) -> None:
    """Rewrite the visit summary under ``root`` without superseded rows and in few files, so that it
    stays quick to read after many batches (see :func:`shoptrail.streaming.versions.compact`)."""
    columns = [c for c in VISIT_COLUMNS if c != "visit_id"]
    versions.compact(spark, _folder(root, SUMMARY_FOLDER), ["visit_id"], columns)


def visit_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """The current visit summary kept under ``root``: one row per visit, latest version."""
    columns = [c for c in VISIT_COLUMNS if c != "visit_id"]
    table = versions.current(spark, _folder(root, SUMMARY_FOLDER), ["visit_id"], columns)
    if table is None:
        raise FileNotFoundError(f"no visit summary has been merged under {root}")
    return table.select(*VISIT_COLUMNS)


def product_stats_table(spark: SparkSession, root: str) -> DataFrame:
    """The current product funnel kept under ``root``, with the same rule as the batch funnel:
    only products seen in both an abandoned and a purchasing visit."""
    table = versions.current(spark, _folder(root, PRODUCTS_FOLDER), ["product_id"], PRODUCT_TOTALS)
    if table is None:
        raise FileNotFoundError(f"no product funnel has been merged under {root}")
    both = (F.col("abandoned_visits") > 0) & (F.col("purchasing_visits") > 0)
    return table.where(both).select("product_id", *COUNT_COLUMNS)
