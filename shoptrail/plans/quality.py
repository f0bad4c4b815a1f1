"""Data-quality reports and cleaning of the raw tables.

The clickstream arrives dirty: repeated deliveries, late events, events on NULL or unknown pages
or with unknown codes, cookies missing from ``shop_users`` and cookies claimed by two users.
These jobs measure and quarantine those faults so the analyses' silent inner joins can be
checked, and write cleaned tables.

Reports that involve the users table reduce events to (visit, cookie) grain first, so the very
active crawler cookie reaches the cookie-keyed join as a few rows per visit; ownership is
summarised with partial aggregates rather than per-cookie windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.calendar import event_date
from shoptrail.functions.ratios import pct
from shoptrail.operators.campaigns import campaign_calendar
from shoptrail.operators.events import distinct_events
from shoptrail.plans.runner import on_tables
from shoptrail.plans.sqltext import DISTINCT_EVENTS, pct_sql
from shoptrail.session import fresh_location
from shoptrail.sources.sinks import materialize
from shoptrail.sources.tables import EVENT_COLUMNS, Clickstream, load_clickstream

REASONS = ["null_page", "unknown_page", "unknown_event_type"]


def cookie_owner_conflicts(cs: Clickstream) -> DataFrame:
    """Cookies linked to two or more distinct users: how many, which (ascending), and the
    earliest and latest link time among the cookie's rows."""
    per_cookie = cs.users.groupBy("cookie_id").agg(
        F.count_distinct("user_id").alias("num_users"),
        F.sort_array(F.collect_set("user_id")).alias("user_ids"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )
    return per_cookie.where(F.col("num_users") > 1)


def clean_user_cookies(cs: Clickstream) -> DataFrame:
    """One row per distinct (user, cookie) link with its first link time, the number of users
    claiming the cookie, and whether this user is the cookie's latest owner (latest first link,
    ties to the highest user id)."""
    links = cs.users.groupBy("user_id", "cookie_id").agg(F.min("start_date").alias("start_date"))
    per_cookie = links.groupBy("cookie_id").agg(
        F.count("*").alias("owners"),
        F.max(F.struct("start_date", "user_id"))["user_id"].alias("latest_user"),
    )
    joined = links.join(per_cookie, "cookie_id", "inner")
    return joined.select(
        "user_id",
        "cookie_id",
        "start_date",
        "owners",
        (F.col("user_id") == F.col("latest_user")).alias("latest_owner"),
    )


def visit_sequence_check(cs: Clickstream) -> DataFrame:
    """Visits breaking the expected shape: sequence numbers other than exactly 1..n, several
    cookies, or an event with a larger sequence number but an earlier time than another."""
    events = distinct_events(cs.events, ["cookie_id", "event_time"])
    ordered = Window.partitionBy("visit_id").orderBy("sequence_number")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.col("sequence_number")
    flagged = events.withColumns(
        {
            "reversed": F.col("event_time") < F.max("event_time").over(upto),
            "new_number": number.isNotNull() & ~number.eqNullSafe(F.lag(number).over(ordered)),
        }
    )
    # Different numbers and cookies are counted in steps that all keep the partitioning by visit.
    per_cookie = flagged.groupBy("visit_id", "cookie_id").agg(
        F.count("*").alias("events"),
        F.min("sequence_number").alias("first"),
        F.max("sequence_number").alias("last"),
        F.count_if("new_number").alias("numbers"),
        F.bool_or("reversed").alias("reversed"),
    )
    per_visit = per_cookie.groupBy("visit_id").agg(
        F.sum("events").alias("num_events"),
        F.min("first").alias("min_seq"),
        F.max("last").alias("max_seq"),
        F.sum("numbers").alias("num_distinct_seq"),
        F.count("cookie_id").alias("num_cookies"),
        F.bool_or("reversed").alias("time_reversed"),
    )
    regular = (
        (F.col("min_seq") == 1)
        & (F.col("max_seq") == F.col("num_events"))
        & (F.col("num_distinct_seq") == F.col("num_events"))
    )
    return per_visit.where(~regular | (F.col("num_cookies") > 1) | F.col("time_reversed"))


def _problem(table: str, key: Column, problem: str) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        key.cast("string").alias("key_value"),
        F.lit(problem).alias("problem"),
    ]


def validate_dimensions(cs: Clickstream) -> DataFrame:
    """Key and consistency faults of the page, event-code and campaign dimensions: repeated
    keys, pages with only one of product id and category, empty campaign periods, and pairs of
    campaigns whose open periods overlap (``'a-b'``, a < b). Empty means the dimensions pass.

    Overlapping pairs are found by joining the campaign calendar with itself on the day, an
    equi-join that only pairs campaigns sharing a day."""

    def repeated(df: DataFrame, table: str, key: str) -> DataFrame:
        counts = df.groupBy(key).count().where(F.col("count") > 1)
        return counts.select(*_problem(table, F.col(key), "duplicate_key"))

    pages = cs.pages
    partial = pages.where(F.col("product_id").isNull() != F.col("product_category").isNull())
    campaigns = cs.campaigns
    empty = campaigns.where(F.col("end_date") <= F.col("start_date"))
    days = campaign_calendar(campaigns).select(
        "day", F.explode("campaigns").alias("c")
    ).select("day", "c.*")
    a = days.select([F.col(c).alias(f"a_{c}") for c in days.columns])
    b = days.select([F.col(c).alias(f"b_{c}") for c in days.columns])
    pairs = a.join(
        b,
        (F.col("a_day") == F.col("b_day")) & (F.col("a_campaign_id") < F.col("b_campaign_id")),
        "inner",
    )
    overlapping = pairs.where(
        F.greatest("a_start_date", "b_start_date") < F.least("a_end_date", "b_end_date")
    ).select("a_campaign_id", "b_campaign_id").dropDuplicates()
    overlap_key = F.concat_ws(
        "-", F.col("a_campaign_id").cast("string"), F.col("b_campaign_id").cast("string")
    )
    parts = [
        repeated(pages, "page_hierarchy", "page_id"),
        repeated(cs.event_types, "event_identifier", "event_type"),
        repeated(campaigns, "campaign_identifier", "campaign_id"),
        partial.select(*_problem("page_hierarchy", F.col("page_id"), "partial_product")),
        empty.select(*_problem("campaign_identifier", F.col("campaign_id"), "empty_period")),
        overlapping.select(*_problem("campaign_identifier", overlap_key, "overlap")),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def late_arrival_report(cs: Clickstream, late_after_seconds: int = 3600) -> DataFrame:
    """Per event date: events, events received more than an hour after they happened, their
    share, and the longest delay in seconds."""
    events = distinct_events(cs.events, ["event_time", "received_at"])
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
    per_day = events.groupBy(event_date("event_time").alias("event_date")).agg(
        F.count("*").alias("num_events"),
        F.count_if(delay_us > late_after_seconds * 1_000_000).alias("num_late"),
        F.max(delay_us).alias("max_delay_us"),
    )
    return per_day.select(
        "event_date",
        "num_events",
        "num_late",
        pct(F.col("num_late"), F.col("num_events"), 2).alias("late_pct"),
        (F.col("max_delay_us").cast("double") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    )


def invalid_reason(cs: Clickstream, events: DataFrame) -> DataFrame:
    """Attach ``reason``: 'null_page', else 'unknown_page', else 'unknown_event_type', else
    NULL for a valid event. The small dimensions join without moving the events."""
    pages = cs.pages.select("page_id", F.lit(True).alias("_page_known"))
    types = cs.event_types.select("event_type", F.lit(True).alias("_type_known"))
    joined = events.join(pages, "page_id", "left").join(types, "event_type", "left")
    reason = (
        F.when(F.col("page_id").isNull(), "null_page")
        .when(F.col("_page_known").isNull(), "unknown_page")
        .when(F.col("_type_known").isNull(), "unknown_event_type")
    )
    return joined.withColumn("reason", reason).drop("_page_known", "_type_known")


def quarantine_events(cs: Clickstream) -> DataFrame:
    """Each distinct invalid event once, with its columns and the first reason it fails:
    NULL page, unknown page, or unknown event type. A cookie missing from the users table is
    not a fault."""
    checked = invalid_reason(cs, distinct_events(cs.events))
    return checked.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")


def orphan_event_report(cs: Clickstream) -> DataFrame:
    """Events that the analyses' inner joins drop, by cause (an event counts under every cause
    that applies): unknown cookie, NULL page, unknown page, unknown event type; with the
    distinct visits holding them. Always four rows."""
    events = distinct_events(cs.events, ["cookie_id", "page_id", "event_type"])
    pages = cs.pages.select("page_id", F.lit(True).alias("page_known"))
    types = cs.event_types.select("event_type", F.lit(True).alias("type_known"))
    page = F.col("page_id")
    reasons = {
        "null_page": page.isNull(),
        "unknown_page": page.isNotNull() & F.col("page_known").isNull(),
        "unknown_event_type": F.col("type_known").isNull(),
    }
    per_visit = (
        events.join(pages, "page_id", "left")
        .join(types, "event_type", "left")
        .groupBy("visit_id")
        .agg(*[F.count_if(applies).alias(reason) for reason, applies in reasons.items()])
    )
    # Visits of unknown cookies, found with the plain ownership rows so that the visits of one very
    # active cookie can be split over several tasks.
    strangers = (
        events.groupBy("visit_id", "cookie_id")
        .agg(F.count("*").alias("n"))
        .join(cs.users.select("cookie_id"), "cookie_id", "left_anti")
        .groupBy("visit_id")
        .agg(F.sum("n").alias("unknown_cookie"))
    )
    return _reason_rows(strangers, ["unknown_cookie"]).union(_reason_rows(per_visit, [*reasons]))


def _reason_rows(per_visit: DataFrame, reasons: list[str]) -> DataFrame:
    """``reason, num_events, num_visits`` from the events per visit in the columns ``reasons``."""
    totals = per_visit.agg(
        *[F.coalesce(F.sum(r), F.lit(0)).alias(f"{r}_events") for r in reasons],
        *[F.count_if(F.col(r) > 0).alias(f"{r}_visits") for r in reasons],
    )
    rows = [
        F.struct(
            F.lit(r).alias("reason"),
            F.col(f"{r}_events").alias("num_events"),
            F.col(f"{r}_visits").alias("num_visits"),
        )
        for r in reasons
    ]
    return totals.select(F.inline(F.array(*rows)))


def clean_user_cookies_saved(spark, path: str) -> DataFrame:
    """Clean the ownership table under ``path``, write it to the shared work folder and return
    the written table."""
    cleaned = clean_user_cookies(load_clickstream(spark, path))
    return materialize(cleaned, fresh_location(spark, "clean_user_cookies"))


def quarantine_events_saved(spark, path: str) -> DataFrame:
    """Write the invalid events under ``path`` to a quarantine table kept apart from clean
    events, and return it."""
    rejected = quarantine_events(load_clickstream(spark, path))
    return materialize(rejected, fresh_location(spark, "quarantine_events"))


cookie_owner_conflicts_job = on_tables(cookie_owner_conflicts)
clean_user_cookies_job = clean_user_cookies_saved
visit_sequence_check_job = on_tables(visit_sequence_check)
validate_dimensions_job = on_tables(validate_dimensions)
late_arrival_report_job = on_tables(late_arrival_report)
quarantine_events_job = quarantine_events_saved
orphan_event_report_job = on_tables(orphan_event_report)


# --- The same results as plain SQL over the five tables (DuckDB dialect) -------------------

COOKIE_OWNER_CONFLICTS_SQL = """
SELECT cookie_id, CAST(count(DISTINCT user_id) AS BIGINT) AS num_users,
       list_sort(list_distinct(list(user_id))) AS user_ids,
       min(start_date) AS first_start, max(start_date) AS last_start
FROM shop_users GROUP BY cookie_id HAVING count(DISTINCT user_id) > 1
"""

CLEAN_USER_COOKIES_SQL = """
WITH links AS (
    SELECT user_id, cookie_id, min(start_date) AS start_date
    FROM shop_users GROUP BY user_id, cookie_id
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY cookie_id) AS owners,
           row_number() OVER (PARTITION BY cookie_id
                              ORDER BY start_date DESC, user_id DESC) AS rn
    FROM links
)
SELECT user_id, cookie_id, start_date, CAST(owners AS BIGINT) AS owners,
       rn = 1 AS latest_owner
FROM ranked
"""

VISIT_SEQUENCE_CHECK_SQL = f"""
WITH e AS ({DISTINCT_EVENTS}),
rev AS (
    SELECT DISTINCT a.visit_id FROM e a JOIN e b
        ON a.visit_id = b.visit_id AND a.sequence_number > b.sequence_number
       AND a.event_time < b.event_time
),
per_visit AS (
    SELECT visit_id, CAST(count(*) AS BIGINT) AS num_events,
           min(sequence_number) AS min_seq, max(sequence_number) AS max_seq,
           CAST(count(DISTINCT sequence_number) AS BIGINT) AS num_distinct_seq,
           CAST(count(DISTINCT cookie_id) AS BIGINT) AS num_cookies
    FROM e GROUP BY visit_id
)
SELECT p.*, p.visit_id IN (SELECT visit_id FROM rev) AS time_reversed
FROM per_visit p
WHERE NOT (min_seq = 1 AND max_seq = num_events AND num_distinct_seq = num_events)
   OR num_cookies > 1 OR p.visit_id IN (SELECT visit_id FROM rev)
"""

VALIDATE_DIMENSIONS_SQL = """
SELECT 'page_hierarchy' AS table_name, CAST(page_id AS VARCHAR) AS key_value,
       'duplicate_key' AS problem
FROM page_hierarchy GROUP BY page_id HAVING count(*) > 1
UNION ALL
SELECT 'event_identifier', CAST(event_type AS VARCHAR), 'duplicate_key'
FROM event_identifier GROUP BY event_type HAVING count(*) > 1
UNION ALL
SELECT 'campaign_identifier', CAST(campaign_id AS VARCHAR), 'duplicate_key'
FROM campaign_identifier GROUP BY campaign_id HAVING count(*) > 1
UNION ALL
SELECT 'page_hierarchy', CAST(page_id AS VARCHAR), 'partial_product'
FROM page_hierarchy WHERE (product_id IS NULL) <> (product_category IS NULL)
UNION ALL
SELECT 'campaign_identifier', CAST(campaign_id AS VARCHAR), 'empty_period'
FROM campaign_identifier WHERE end_date <= start_date
UNION ALL
SELECT DISTINCT 'campaign_identifier',
       CAST(a.campaign_id AS VARCHAR) || '-' || CAST(b.campaign_id AS VARCHAR), 'overlap'
FROM campaign_identifier a JOIN campaign_identifier b
    ON a.campaign_id < b.campaign_id
   AND greatest(a.start_date, b.start_date) < least(a.end_date, b.end_date)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS num_events,
       CAST(count(*) FILTER (WHERE received_at > event_time + INTERVAL 1 HOUR) AS BIGINT)
           AS num_late,
       {pct_sql("count(*) FILTER (WHERE received_at > event_time + INTERVAL 1 HOUR)",
                "count(*)", 2)} AS late_pct,
       max(epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 AS max_delay_seconds
FROM ({DISTINCT_EVENTS}) e GROUP BY 1
"""

QUARANTINE_EVENTS_SQL = f"""
SELECT e.*,
       CASE WHEN e.page_id IS NULL THEN 'null_page'
            WHEN e.page_id NOT IN (SELECT page_id FROM page_hierarchy) THEN 'unknown_page'
            ELSE 'unknown_event_type' END AS reason
FROM ({DISTINCT_EVENTS}) e
WHERE e.page_id IS NULL
   OR e.page_id NOT IN (SELECT page_id FROM page_hierarchy)
   OR e.event_type NOT IN (SELECT event_type FROM event_identifier)
"""

ORPHAN_EVENT_REPORT_SQL = f"""
WITH e AS ({DISTINCT_EVENTS}),
flags AS (
    SELECT visit_id,
        cookie_id NOT IN (SELECT cookie_id FROM shop_users) AS unknown_cookie,
        page_id IS NULL AS null_page,
        page_id IS NOT NULL AND page_id NOT IN (SELECT page_id FROM page_hierarchy)
            AS unknown_page,
        event_type NOT IN (SELECT event_type FROM event_identifier) AS unknown_event_type
    FROM e
)
SELECT 'unknown_cookie' AS reason,
       CAST(count(*) FILTER (WHERE unknown_cookie) AS BIGINT) AS num_events,
       CAST(count(DISTINCT visit_id) FILTER (WHERE unknown_cookie) AS BIGINT) AS num_visits
FROM flags
UNION ALL SELECT 'null_page', CAST(count(*) FILTER (WHERE null_page) AS BIGINT),
       CAST(count(DISTINCT visit_id) FILTER (WHERE null_page) AS BIGINT) FROM flags
UNION ALL SELECT 'unknown_page', CAST(count(*) FILTER (WHERE unknown_page) AS BIGINT),
       CAST(count(DISTINCT visit_id) FILTER (WHERE unknown_page) AS BIGINT) FROM flags
UNION ALL SELECT 'unknown_event_type',
       CAST(count(*) FILTER (WHERE unknown_event_type) AS BIGINT),
       CAST(count(DISTINCT visit_id) FILTER (WHERE unknown_event_type) AS BIGINT) FROM flags
"""
