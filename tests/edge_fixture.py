"""A small hand-built clickstream whose results are worked out by hand.

Eight visits of five cookies over two months exercise the awkward cases: a purchase after a click,
an abandoned checkout, a visit crossing the exact start of a campaign, overlapping campaigns, two
purchases and an add after purchasing, a help page whose id contains 12, a cookie missing from
the users table and a campaign visit without ads. Events are one minute apart.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd

from shoptrail.sources.tables import (
    CAMPAIGNS,
    EVENT_TYPES,
    EVENTS,
    PAGES,
    USERS,
    clickstream_from_rows,
)

USERS_ROWS = [
    (1, "c1", datetime(2020, 1, 1)),
    (1, "c2", datetime(2020, 1, 1)),
    (2, "c3", datetime(2020, 1, 1)),
    (2, "c4", datetime(2020, 1, 1)),
    (2, "c5", datetime(2020, 1, 1)),
]

PAGES_ROWS = [
    (1, "Home", None, None),
    (3, "Alpha", "A", 1),
    (4, "Beta", "A", 2),
    (5, "Gamma", "B", 3),
    (12, "Checkout", None, None),
    (13, "Confirmation", None, None),
    (112, "Help", None, None),
]

EVENT_TYPES_ROWS = [
    (1, "Page View"),
    (2, "Add to Cart"),
    (3, "Purchase"),
    (4, "Ad Impression"),
    (5, "Ad Click"),
]

CAMPAIGNS_ROWS = [
    (1, "Winter", datetime(2020, 1, 10), datetime(2020, 1, 20)),
    (2, "Flash", datetime(2020, 1, 18), datetime(2020, 1, 19)),
]

# visit, cookie, start, events as (event_type, page_id)
VISITS = [
    ("v1", "c1", datetime(2020, 1, 11, 10), [(4, 1), (5, 1), (1, 4), (2, 4), (1, 3), (2, 3), (1, 12), (3, 13)]),
    ("v2", "c2", datetime(2020, 1, 12, 10), [(4, 1), (1, 3), (2, 3), (1, 4), (1, 12)]),
    ("v3", "c3", datetime(2020, 1, 9, 23, 59), [(1, 1), (4, 1), (1, 3), (2, 3), (3, 13)]),
    ("v4", "c3", datetime(2020, 1, 18, 10), [(4, 1), (1, 4), (2, 4), (3, 13)]),
    ("v5", "c4", datetime(2020, 2, 1, 10), [(1, 5), (3, 13), (3, 13), (2, 5)]),
    ("v6", "c1", datetime(2020, 2, 2, 10), [(4, 1), (1, 112)]),
    ("v7", "c9", datetime(2020, 1, 13, 10), [(1, 3), (2, 3)]),
    ("v8", "c4", datetime(2020, 1, 14, 10), [(1, 1)]),
]


def event_rows(visits=VISITS, repeat_first: bool = True):
    """Event rows of ``visits``; with ``repeat_first`` the first event of each visit is
    delivered twice, which no result may notice."""
    rows = []
    for visit, cookie, start, events in visits:
        for i, (event_type, page) in enumerate(events):
            t = start + timedelta(minutes=i)
            rows.append((visit, cookie, page, event_type, i + 1, t, t))
        if repeat_first:
            rows.append(rows[-len(events)])
    return rows


def edge_clickstream(spark, events=None):
    return clickstream_from_rows(
        spark,
        users=USERS_ROWS,
        events=events if events is not None else event_rows(),
        pages=PAGES_ROWS,
        event_types=EVENT_TYPES_ROWS,
        campaigns=CAMPAIGNS_ROWS,
    )


def edge_frames(events=None) -> dict:
    """The same tables as pandas frames, for running the SQL statements in DuckDB."""
    from shoptrail.sources.tables import SCHEMAS

    def frame(rows, name):
        columns = [f.name for f in SCHEMAS[name].fields]
        df = pd.DataFrame(rows, columns=columns)
        for f in SCHEMAS[name].fields:
            kind = f.dataType.simpleString()
            if kind in ("int", "bigint"):
                df[f.name] = df[f.name].astype("Int32" if kind == "int" else "Int64")
            elif kind == "string":
                df[f.name] = df[f.name].astype("object")
        return df

    return {
        USERS: frame(USERS_ROWS, USERS),
        EVENTS: frame(events if events is not None else event_rows(), EVENTS),
        PAGES: frame(PAGES_ROWS, PAGES),
        EVENT_TYPES: frame(EVENT_TYPES_ROWS, EVENT_TYPES),
        CAMPAIGNS: frame(CAMPAIGNS_ROWS, CAMPAIGNS),
    }
