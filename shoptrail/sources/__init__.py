"""Reading the clickstream tables and writing derived tables."""

from shoptrail.sources.tables import (
    CAMPAIGNS,
    EVENT_COLUMNS,
    EVENT_TYPES,
    EVENTS,
    PAGES,
    SCHEMAS,
    USERS,
    Clickstream,
    clickstream_from_rows,
    load_clickstream,
    read_table,
)

__all__ = [
    "CAMPAIGNS",
    "EVENT_COLUMNS",
    "EVENT_TYPES",
    "EVENTS",
    "PAGES",
    "SCHEMAS",
    "USERS",
    "Clickstream",
    "clickstream_from_rows",
    "load_clickstream",
    "read_table",
]
