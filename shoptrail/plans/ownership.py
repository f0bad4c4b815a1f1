"""Who owned a visit's cookie when the visit was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.runner import on_tables
from shoptrail.sources.tables import Clickstream


def owner_at_visit(cs: Clickstream) -> DataFrame:
    """Every visit with the user who owned its cookie at its start, and since when.

    The newest link that isn't later than the visit counts, ties going to the highest user_id; visits
    without one keep a row. Events are summed up to visits first, and owners are picked per visit after
    the join, so the visits of one very active cookie can be split over many tasks.
    """
    visit = ["visit_id", "cookie_id"]
    visits = cs.events.groupBy(*visit).agg(F.min("event_time").alias("visit_start_time"))
    links = cs.users.select(
        F.col("cookie_id").alias("linked_cookie"), F.struct("start_date", "user_id").alias("link")
    ).distinct()
    in_time = (F.col("cookie_id") == F.col("linked_cookie")) & (F.col("link.start_date") <= F.col("visit_start_time"))
    return (
        visits.join(links, in_time, "left")
        .groupBy(*visit, "visit_start_time")
        .agg(F.max("link").alias("link"))
        .select(*visit, "visit_start_time", F.col("link.user_id"), F.col("link.start_date").alias("owner_since"))
    )


owner_at_visit_job = on_tables(owner_at_visit)


# --- The same result as plain SQL (DuckDB dialect) ------------------------------------------

OWNER_AT_VISIT_SQL = """
WITH v AS (
    SELECT visit_id, cookie_id, min(event_time) AS visit_start_time FROM visit_events GROUP BY 1, 2
)
SELECT v.*, o.user_id, o.start_date AS owner_since FROM v LEFT JOIN LATERAL (
    SELECT user_id, start_date FROM shop_users u
    WHERE u.cookie_id = v.cookie_id AND u.start_date <= v.visit_start_time
    ORDER BY start_date DESC, user_id DESC LIMIT 1
) o ON true
"""
