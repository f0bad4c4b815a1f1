"""Reusable steps of the analyses: deduplication, enrichment, campaign tagging, visit paths."""

from shoptrail.operators.campaigns import campaign_calendar, tag_campaigns
from shoptrail.operators.events import (
    distinct_events,
    enrich_events,
    named_events,
    page_events,
)
from shoptrail.operators.owners import cookie_owners, with_latest_owner

__all__ = [
    "campaign_calendar",
    "cookie_owners",
    "distinct_events",
    "enrich_events",
    "with_latest_owner",
    "named_events",
    "page_events",
    "tag_campaigns",
]
