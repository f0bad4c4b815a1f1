"""Visit paths, page transitions and sessions rebuilt from event times.

Paths and transitions are per-visit sequences, computed on the visit-partitioned events with no
further shuffle. Rebuilding sessions from inactivity is a per-cookie question, and one crawler
cookie holds a large share of all events, so a window over whole cookies would put it in one
task. Instead the events are summed up per slot as long as the inactivity limit, and only those
slots are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.events import (
    ADD_TO_CART,
    PAGE_VIEW,
    PURCHASE,
    distinct_events,
    enrich_events,
    named_events,
    page_events,
)
from shoptrail.plans.runner import on_tables
from shoptrail.plans.sqltext import DISTINCT_EVENTS, NAMED_EVENTS, PAGE_EVENTS
from shoptrail.sources.tables import EVENT_COLUMNS, Clickstream

PATH_FIELDS = [
    ("event_str", "event_name"),
    ("page_str", "page_id"),
    ("pn_str", "page_name"),
    ("pid_str", "product_id"),
    ("pcat_str", "product_category"),
]


def _field_of(field: str):
    return lambda step: step[field]


def visit_paths(cs: Clickstream) -> DataFrame:
    """Each visit's events (known type and page) in sequence order as five ``', '``-joined
    lists: event names, page ids, page names, product ids and categories ('none' when NULL)."""
    events = page_events(cs, ["visit_id", "sequence_number"])
    step = F.struct(
        "sequence_number",
        F.col("event_name"),
        F.col("page_id").cast("string").alias("page_id"),
        F.col("page_name"),
        F.coalesce(F.col("product_id").cast("string"), F.lit("none")).alias("product_id"),
        F.coalesce(F.col("product_category"), F.lit("none")).alias("product_category"),
    )
    per_visit = events.groupBy("visit_id").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    return per_visit.select(
        "visit_id",
        *[
            F.array_join(F.transform("steps", _field_of(field)), ", ").alias(name)
            for name, field in PATH_FIELDS
        ],
    )


def explode_paths(cs: Clickstream, paths: DataFrame | None = None) -> DataFrame:
    """Parallel path lists back to one row per visit and position (from 1): each list is split
    on ``', '`` and the pieces are zipped, padding shorter lists with NULL."""
    paths = paths if paths is not None else visit_paths(cs)
    names = ["event_name", "page_id", "page_name", "product_id", "product_category"]
    zipped = F.arrays_zip(
        *[F.split(F.col(src), ", ").alias(dst) for (src, _), dst in zip(PATH_FIELDS, names)]
    )
    exploded = paths.select("visit_id", F.posexplode(zipped).alias("pos", "piece"))
    return exploded.select(
        "visit_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("piece")[n].alias(n) for n in names],
    )


def filter_visits(
    cs: Clickstream,
    having: Sequence[str] = (ADD_TO_CART,),
    lacking: Sequence[str] = (PURCHASE,),
) -> DataFrame:
    """Events (known type) of the visits that contain every event name in ``having`` and none
    in ``lacking``; visits are kept or dropped whole."""
    events = named_events(cs)
    visit = Window.partitionBy("visit_id")
    keep = F.lit(True)
    for name in having:
        keep = keep & F.bool_or(F.col("event_name") == name).over(visit)
    for name in lacking:
        keep = keep & ~F.bool_or(F.col("event_name") == name).over(visit)
    flagged = events.withColumn("_keep", keep)
    return flagged.where(F.col("_keep")).select(*EVENT_COLUMNS, "event_name")


def page_transitions(cs: Clickstream) -> DataFrame:
    """Moves between consecutive page views (non-NULL page) within visits: how many times each
    (from, to) pair occurs and in how many visits."""
    views = named_events(cs, ["page_id"]).where(
        (F.col("event_name") == PAGE_VIEW) & F.col("page_id").isNotNull()
    )
    ordered = Window.partitionBy("visit_id").orderBy("sequence_number")
    moves = views.select(
        "visit_id",
        F.col("page_id").alias("from_page_id"),
        F.lead("page_id").over(ordered).alias("to_page_id"),
    ).where(F.col("to_page_id").isNotNull())
    return moves.groupBy("from_page_id", "to_page_id").agg(
        F.count("*").alias("num_transitions"), F.count_distinct("visit_id").alias("num_visits")
    )


def sessionize_by_inactivity(cs: Clickstream, gap_minutes: int = 30) -> DataFrame:
    """Sessions per cookie rebuilt from event times: a new session starts at the cookie's first
    event and at every event more than ``gap_minutes`` after the cookie's previous one. One row
    per session with its first and last event time, events, and distinct visits.

    Events of a cookie that fall into the same slot of ``gap_minutes`` always belong together, so
    they are summed up per slot first. Only slots are put in order, and a cookie has a limited
    number of them however many events it sends.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    since = F.timestamp_diff("MICROSECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("event_time"))
    slot = (since - F.pmod(since, F.lit(gap_us))).alias("slot")
    # Repeated deliveries change neither end of a slot, so no event is shuffled for these.
    slots = cs.events.groupBy("cookie_id", slot).agg(
        F.min("event_time").alias("slot_start"), F.max("event_time").alias("slot_end")
    )
    in_order = Window.partitionBy("cookie_id").orderBy("slot")
    pause = F.timestamp_diff("MICROSECOND", F.lag("slot_end").over(in_order), F.col("slot_start"))
    opens = F.when(F.coalesce(pause > gap_us, F.lit(True)), F.col("slot_start"))
    sessions = slots.withColumn("opened", opens).select(
        "cookie_id", "slot", F.max("opened").over(in_order).alias("session_start")
    )
    per_visit = (
        distinct_events(cs.events, ["cookie_id", "event_time"])
        .groupBy("visit_id", "cookie_id", slot)
        .agg(F.max("event_time").alias("last_time"), F.count("*").alias("events"))
    )
    return (
        per_visit.join(sessions, ["cookie_id", "slot"])
        .groupBy("cookie_id", "session_start")
        .agg(
            F.max("last_time").alias("session_end"),
            F.sum("events").alias("num_events"),
            F.count_distinct("visit_id").alias("num_visits"),
        )
    )


visit_paths_job = on_tables(visit_paths)
explode_paths_job = on_tables(explode_paths)
filter_visits_job = on_tables(filter_visits)
enrich_events_job = on_tables(enrich_events)
page_transitions_job = on_tables(page_transitions)
sessionize_by_inactivity_job = on_tables(sessionize_by_inactivity)


# --- The same results as plain SQL over the five tables (DuckDB dialect) -------------------

VISIT_PATHS_SQL = f"""
SELECT visit_id,
    string_agg(event_name, ', ' ORDER BY sequence_number) AS event_str,
    string_agg(CAST(page_id AS VARCHAR), ', ' ORDER BY sequence_number) AS page_str,
    string_agg(page_name, ', ' ORDER BY sequence_number) AS pn_str,
    string_agg(coalesce(CAST(product_id AS VARCHAR), 'none'), ', ' ORDER BY sequence_number)
        AS pid_str,
    string_agg(coalesce(product_category, 'none'), ', ' ORDER BY sequence_number) AS pcat_str
FROM ({PAGE_EVENTS}) p GROUP BY visit_id
"""

EXPLODE_PATHS_SQL = f"""
WITH p AS ({VISIT_PATHS_SQL}),
lists AS (
    SELECT visit_id, string_split(event_str, ', ') AS a, string_split(page_str, ', ') AS b,
           string_split(pn_str, ', ') AS c, string_split(pid_str, ', ') AS d,
           string_split(pcat_str, ', ') AS e
    FROM p
),
positions AS (
    SELECT *, unnest(range(1, greatest(len(a), len(b), len(c), len(d), len(e)) + 1)) AS position
    FROM lists
)
SELECT visit_id, CAST(position AS INTEGER) AS position, a[position] AS event_name,
       b[position] AS page_id, c[position] AS page_name, d[position] AS product_id,
       e[position] AS product_category
FROM positions
"""

FILTER_VISITS_SQL = f"""
WITH n AS ({NAMED_EVENTS})
SELECT visit_id, cookie_id, page_id, event_type, sequence_number, event_time, received_at,
       event_name
FROM n
WHERE visit_id IN (SELECT visit_id FROM n WHERE event_name = 'Add to Cart')
  AND visit_id NOT IN (SELECT visit_id FROM n WHERE event_name = 'Purchase')
"""

ENRICH_EVENTS_SQL = f"SELECT * FROM ({PAGE_EVENTS}) p"

PAGE_TRANSITIONS_SQL = f"""
WITH v AS (
    SELECT visit_id, sequence_number, page_id FROM ({NAMED_EVENTS}) n
    WHERE event_name = 'Page View' AND page_id IS NOT NULL
),
moves AS (
    SELECT visit_id, page_id AS from_page_id,
           lead(page_id) OVER (PARTITION BY visit_id ORDER BY sequence_number) AS to_page_id
    FROM v
)
SELECT from_page_id, to_page_id, CAST(count(*) AS BIGINT) AS num_transitions,
       CAST(count(DISTINCT visit_id) AS BIGINT) AS num_visits
FROM moves WHERE to_page_id IS NOT NULL GROUP BY 1, 2
"""

SESSIONIZE_BY_INACTIVITY_SQL = f"""
WITH e AS ({DISTINCT_EVENTS}),
gaps AS (
    SELECT cookie_id, visit_id, event_time,
           lag(event_time) OVER (PARTITION BY cookie_id ORDER BY event_time) AS prev
    FROM e
),
marks AS (
    SELECT *, CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS is_start
    FROM gaps
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY cookie_id ORDER BY event_time
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM marks
)
SELECT cookie_id, min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(count(*) AS BIGINT) AS num_events, CAST(count(DISTINCT visit_id) AS BIGINT)
           AS num_visits
FROM numbered GROUP BY cookie_id, session_no
"""
