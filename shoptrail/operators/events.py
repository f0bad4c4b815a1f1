"""Event-level steps: removing repeated deliveries and attaching the dimensions.

Repeated deliveries are exact copies, so ``(visit_id, sequence_number)`` identifies an event.
Deduplication shuffles the events once, hash-partitioned by ``visit_id``; every visit-level
aggregate or window that follows reuses that partitioning instead of shuffling again. Visits are
short (hundreds of events at most), so the partitioning is not skewed even when one cookie owns
a large share of all events. The dimensions are small and fixed; joins with them are left to the
planner, which broadcasts them by their measured size and keeps the visit partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.sources.tables import EVENT_COLUMNS, Clickstream

EVENT_KEY = ["visit_id", "sequence_number"]
PAGE_VIEW = "Page View"
ADD_TO_CART = "Add to Cart"
PURCHASE = "Purchase"
# As many events make one more task. Its hash tables, sorts and windows then take some hundred MB.
EVENTS_PER_TASK = 500_000


def distinct_events(events: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Each event once, with ``columns`` (all seven by default), hash-partitioned by visit.

    Only the needed columns are read and shuffled; filters applied to ``events`` beforehand are
    pushed into the scan. Copies are identical rows, so distinct rows of the projection are the
    distinct events; grouping on all projected columns keeps the step a hash aggregate.

    There are as many partitions as the session sets, or more if each would get over ``EVENTS_PER_TASK``
    events, so ``events`` are counted first. Adaptive execution doesn't merge them: it would go by their
    compressed size, and events compress so well that the hash tables, sorts and windows over one merged
    partition could take gigabytes.
    """
    wanted = list(columns) if columns is not None else EVENT_COLUMNS
    keep = list(dict.fromkeys([*EVENT_KEY, *wanted]))
    at_least = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(at_least, math.ceil(events.count() / EVENTS_PER_TASK))
    return events.select(*keep).repartition(partitions, "visit_id").distinct()


def with_event_names(cs: Clickstream, events: DataFrame) -> DataFrame:
    """Attach ``event_name``; events whose type is not in the event dimension drop."""
    names = cs.event_types.select("event_type", "event_name")
    return events.join(names, "event_type", "inner")


def with_pages(events: DataFrame, cs: Clickstream, columns: Iterable[str]) -> DataFrame:
    """Attach page attributes; events whose page is NULL or unknown drop."""
    pages = cs.pages.select("page_id", *columns)
    return events.join(pages, "page_id", "inner")


def named_events(cs: Clickstream, columns: Iterable[str] | None = None) -> DataFrame:
    """Distinct events whose type is known, with ``event_name``."""
    cols = list(columns) if columns is not None else EVENT_COLUMNS
    return with_event_names(cs, distinct_events(cs.events, [*cols, "event_type"]))


def page_events(
    cs: Clickstream,
    columns: Iterable[str] | None = None,
    page_columns: Iterable[str] = ("page_name", "product_category", "product_id"),
) -> DataFrame:
    """Distinct events whose type and page are both known, with the event name and the
    requested page attributes: the events that take part in the funnel analyses."""
    cols = list(columns) if columns is not None else EVENT_COLUMNS
    base = distinct_events(cs.events, [*cols, "event_type", "page_id"])
    return with_pages(with_event_names(cs, base), cs, page_columns)


def enrich_events(cs: Clickstream) -> DataFrame:
    """Every distinct event with a known type and page, with its event name and its page's
    name, product and category (NULL on pages without a product)."""
    enriched = page_events(cs)
    return enriched.select(
        *EVENT_COLUMNS, "event_name", "page_name", "product_category", "product_id"
    )
