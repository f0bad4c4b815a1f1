"""Registered users as people: accounts that belong together, and accounts nobody uses any more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.components import connected_components
from shoptrail.operators.owners import cookie_owners
from shoptrail.plans.runner import on_tables
from shoptrail.session import checkpointed, saved_location
from shoptrail.sources import load_clickstream
from shoptrail.sources.sinks import save_tables
from shoptrail.sources.tables import Clickstream, table_path


def merge_linked_users(cs: Clickstream) -> DataFrame:
    """Every user with the person they probably are: all users linked by shared cookies, directly or
    through others. A person goes by their smallest user_id.

    Users of a cookie are linked to its smallest user instead of to each other, so a cookie that very
    many users share adds one link per user.
    """
    owners = checkpointed(cookie_owners(cs.users))
    first = owners.groupBy("cookie_id").agg(F.min("user_id").alias("b"))
    links = owners.join(first, "cookie_id").where("user_id != b").select(F.col("user_id").alias("a"), "b")
    groups = connected_components(links).withColumnRenamed("node", "user_id")
    members = owners.join(groups, "user_id", "left").withColumn("label", F.coalesce("label", "user_id"))
    people = members.groupBy("label").agg(
        F.min("user_id").alias("person_id"),
        F.count_distinct("user_id").alias("num_users"),
        F.count_distinct("cookie_id").alias("num_cookies"),
    )
    return (
        members.select("user_id", "label")
        .distinct()
        .join(people, "label")
        .select("user_id", "person_id", "num_users", "num_cookies")
    )


merge_linked_users_job = on_tables(merge_linked_users)


def erase_inactive_users(
    cs: Clickstream, sources: DataFrame, root: str, inactive_days: int = 90
) -> DataFrame:
    """Erase users last seen more than ``inactive_days`` before the latest event, and return the log
    of who was erased.

    A user is seen whenever one of their cookies is, whoever else owns it; users without events count
    as seen when their newest cookie was linked. The tables shop_users, visit_events and
    visit_sources without them are saved under ``root`` together with the log, all at once. Events
    stay if their cookie has an owner who stays or no owner at all, and ``sources`` (visit_id, ...) loses
    the visits that have no event left. The given tables aren't changed.
    """
    seen = cs.events.groupBy("cookie_id").agg(F.max("event_time").alias("seen"))
    owned = cs.users.groupBy("user_id", "cookie_id").agg(F.max("start_date").alias("linked"))
    latest = cs.events.agg(F.max("event_time").alias("latest"))  # one row
    inactive = checkpointed(
        owned.join(seen, "cookie_id", "left")
        .groupBy("user_id")
        .agg(
            F.coalesce(F.max("seen"), F.max("linked")).alias("last_seen_at"),
            F.count(F.lit(1)).alias("num_cookies"),
        )
        .join(F.broadcast(latest))
        .where(F.col("last_seen_at") < F.col("latest") - F.make_dt_interval(F.lit(inactive_days)))
        .drop("latest")
    )
    unowned = checkpointed(
        owned.join(inactive.select("user_id", F.lit(True).alias("erased")), "user_id", "left")
        .groupBy("cookie_id")
        .agg(F.every(F.coalesce("erased", F.lit(False))).alias("erased"))
        .where("erased")
    )
    removed = (
        cs.events.join(unowned, "cookie_id", "left_semi").distinct().groupBy("cookie_id").agg(F.count(F.lit(1)).alias("n"))
    )
    log = (
        owned.join(removed, "cookie_id")
        .groupBy("user_id")
        .agg(F.sum("n").alias("n"))
        .join(inactive, "user_id", "right")
        .select("user_id", "last_seen_at", "num_cookies", F.coalesce("n", F.lit(0)).alias("num_events"))
    )
    emptied = (
        cs.events.select("visit_id", "cookie_id")
        .distinct()
        .join(unowned, "cookie_id", "left")
        .groupBy("visit_id")
        .agg(F.every(F.coalesce("erased", F.lit(False))).alias("erased"))
        .where("erased")
    )
    saved = save_tables(
        {
            "shop_users": cs.users.join(inactive, "user_id", "left_anti").select(*cs.users.columns),
            "visit_events": cs.events.join(unowned, "cookie_id", "left_anti").select(*cs.events.columns),
            "visit_sources": sources.join(emptied, "visit_id", "left_anti").select(*sources.columns),
            "erased_users": log,
        },
        root,
    )
    return saved["erased_users"]


def erase_inactive_users_job(spark: SparkSession, path: str) -> DataFrame:
    """Who was erased from the tables under ``path``, for saved copies of them without these users."""
    sources = spark.read.parquet(table_path(path, "visit_sources"))
    root = saved_location(spark, "active_users", path)
    return erase_inactive_users(load_clickstream(spark, path), sources, root)


# --- The same results as plain SQL (DuckDB dialect) -----------------------------------------

MERGE_LINKED_USERS_SQL = """
WITH RECURSIVE linked AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM shop_users a JOIN shop_users b USING (cookie_id)
), reached AS (
    SELECT * FROM linked
    UNION
    SELECT r.user_id, l.other FROM reached r JOIN linked l ON r.other = l.user_id
)
SELECT r.user_id, min(other) AS person_id, count(DISTINCT other) AS num_users,
       count(DISTINCT cookie_id) AS num_cookies
FROM reached r JOIN shop_users u ON u.user_id = r.other
GROUP BY r.user_id
"""

ERASE_INACTIVE_USERS_SQL = """
WITH e AS (SELECT DISTINCT * FROM visit_events),
seen AS (SELECT cookie_id, max(event_time) AS seen, count(*) AS n FROM e GROUP BY 1),
owned AS (SELECT user_id, cookie_id, max(start_date) AS linked FROM shop_users GROUP BY 1, 2),
inactive AS (
    SELECT user_id, coalesce(max(seen), max(linked)) AS last_seen_at, count(*) AS num_cookies
    FROM owned LEFT JOIN seen USING (cookie_id)
    GROUP BY 1
    HAVING last_seen_at < (SELECT max(event_time) FROM e) - INTERVAL 90 DAY
),
kept AS (SELECT cookie_id FROM owned WHERE user_id NOT IN (SELECT user_id FROM inactive))
SELECT i.*, CAST(coalesce(sum(n), 0) AS BIGINT) AS num_events
FROM inactive i JOIN owned USING (user_id)
LEFT JOIN seen ON seen.cookie_id = owned.cookie_id AND seen.cookie_id NOT IN (SELECT cookie_id FROM kept)
GROUP BY ALL
"""
