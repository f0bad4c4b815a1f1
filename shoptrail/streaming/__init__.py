"""Keeping tables current from the event stream: deduplication, hourly counts, the visit
summary and the product funnel, with exactly-once merges on plain Parquet."""

from shoptrail.streaming.jobs import dedupe_events, event_counts, event_counts_table
from shoptrail.streaming.source import event_stream, store_new_events
from shoptrail.streaming.visits import merge_visit_batch, product_stats_table, visit_summary_table

__all__ = [
    "dedupe_events",
    "store_new_events",
    "event_counts",
    "event_counts_table",
    "event_stream",
    "merge_visit_batch",
    "product_stats_table",
    "visit_summary_table",
]
