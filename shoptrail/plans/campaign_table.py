"""Visit-level campaign tables.

``campaign_to_cart`` reproduces the original analysis's table: events joined to their cookie's
owners and to every campaign whose open period contains the event, with visit-wide metrics
spread over each (user, visit, campaign tag) row; overlapping campaigns and shared cookies
multiply its counts. ``visit_summary`` answers the question as asked: one row per visit, its
latest owner, and the campaign running when the visit started.

Plan: events are deduplicated with one shuffle by visit and tagged with campaigns through the
day-bucketed campaign calendar (a broadcast equi-join, no nested loop). They are reduced to
(visit, cookie, tag) grain *before* meeting the users table, so the very active crawler cookie
brings a few rows per visit rather than all of its events into the join; only the reduced rows
are shuffled by cookie. Cart lists are collected per visit, the only grain where a list is the
output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.campaigns import running_at, strictly_containing, with_day_campaigns
from shoptrail.operators.events import distinct_events
from shoptrail.operators.owners import cookie_owners, with_latest_owner
from shoptrail.plans.runner import on_tables
from shoptrail.plans.sqltext import DISTINCT_EVENTS
from shoptrail.session import saved_location
from shoptrail.sources.sinks import save_tables
from shoptrail.sources.tables import Clickstream, load_clickstream

VISIT_COLUMNS = [
    "user_id",
    "visit_id",
    "visit_start_time",
    "page_views",
    "cart_adds",
    "purchase_flag",
    "campaign_name",
    "impression",
    "click",
    "cart_products",
]

PAGE_VIEW_CODE, CART_ADD_CODE, PURCHASE_CODE, IMPRESSION_CODE, CLICK_CODE = 1, 2, 3, 4, 5


def _visit_events(cs: Clickstream) -> DataFrame:
    return distinct_events(cs.events, ["cookie_id", "page_id", "event_type", "event_time"])


def _join_cart_list(entries: DataFrame) -> DataFrame:
    """Sorted ``(sequence_number, page_name)`` entries to ``', '``-joined text; NULL if none."""
    return F.when(
        F.size(entries) > 0, F.array_join(F.transform(entries, lambda x: x["page_name"]), ", ")
    )


def cart_sequence(cs: Clickstream) -> DataFrame:
    """Per (visit, cookie), the cart adds on known pages in sequence order: their sequence
    numbers and page names, each list joined by ``', '``."""
    adds = distinct_events(
        cs.events.where(F.col("event_type") == CART_ADD_CODE), ["cookie_id", "page_id"]
    )
    named = adds.join(cs.pages.select("page_id", "page_name"), "page_id", "inner")
    lists = named.groupBy("visit_id", "cookie_id").agg(
        F.sort_array(F.collect_list(F.struct("sequence_number", "page_name"))).alias("cart")
    )
    return lists.select(
        "visit_id",
        "cookie_id",
        F.array_join(
            F.transform("cart", lambda x: x["sequence_number"].cast("string")), ", "
        ).alias("sequence_str"),
        F.array_join(F.transform("cart", lambda x: x["page_name"]), ", ").alias("product_str"),
    )


def _tagged_events(cs: Clickstream, events: DataFrame) -> DataFrame:
    """Events paired with every campaign strictly containing them (one NULL tag if none)."""
    tagged = with_day_campaigns(events, "event_time", cs.campaigns)
    return tagged.withColumn("_c", F.explode_outer(strictly_containing("event_time"))).select(
        *events.columns, F.col("_c.campaign_name").alias("campaign_name")
    )


def _cart_entry() -> Column:
    """``(sequence_number, page_name)`` of a cart add on a known page, else NULL."""
    is_add = (F.col("event_type") == CART_ADD_CODE) & F.col("page_name").isNotNull()
    return F.when(is_add, F.struct("sequence_number", "page_name"))


def _owned_visit_metrics(cs: Clickstream, tagged: DataFrame, carts: bool = False) -> DataFrame:
    """Rows at (visit, cookie, campaign tag, owner) grain carrying the visit-wide metrics of
    the joined rows (event x owner x tag) of the whole visit; with ``carts`` also its cart list,
    for which ``tagged`` needs the column page_name."""
    t = F.col("event_type")
    in_campaign = F.col("campaign_name").isNotNull()

    def tagged_count(code: int):
        return F.sum(F.when(in_campaign, (t == code).cast("long")))

    grains = tagged.groupBy("visit_id", "cookie_id", "campaign_name").agg(
        F.min("event_time").alias("first_time"),
        F.count_if(t == PAGE_VIEW_CODE).alias("pv"),
        F.count_if(t == CART_ADD_CODE).alias("ca"),
        F.bool_or(t == PURCHASE_CODE).alias("bought"),
        tagged_count(IMPRESSION_CODE).alias("imp"),
        tagged_count(CLICK_CODE).alias("clk"),
        *([F.collect_set(_cart_entry()).alias("cart")] if carts else []),
    )
    visit = Window.partitionBy("visit_id")
    if carts:  # of all cookies of the visit, registered or not; an add may have several tags
        whole_cart = F.array_distinct(F.flatten(F.collect_list("cart").over(visit)))
        grains = grains.withColumn("cart_products", _join_cart_list(F.sort_array(whole_cart))).drop("cart")
    owned = grains.join(cookie_owners(cs.users), "cookie_id", "inner")
    return owned.select(
        "user_id",
        "visit_id",
        "cookie_id",
        "campaign_name",
        F.min("first_time").over(visit).alias("visit_start_time"),
        F.sum("pv").over(visit).alias("page_views"),
        F.sum("ca").over(visit).alias("cart_adds"),
        F.bool_or("bought").over(visit).cast("int").alias("purchase_flag"),
        F.sum("imp").over(visit).alias("impression"),
        F.sum("clk").over(visit).alias("click"),
        *(["cart_products"] if carts else []),
    )


def campaign_to_cart(cs: Clickstream) -> DataFrame:
    """The campaign table as the original analysis builds it: one row per distinct
    (user, visit, campaign tag) with the visit's start, page views, cart adds, purchase flag,
    in-campaign impressions and clicks (NULL when no event of the visit is in a campaign) and
    the visit's ordered cart list."""
    named = _visit_events(cs).join(cs.pages.select("page_id", "page_name"), "page_id", "left")
    metrics = _owned_visit_metrics(cs, _tagged_events(cs, named), carts=True)
    rows = metrics.dropDuplicates(["user_id", "visit_id", "campaign_name"])
    return rows.select(*VISIT_COLUMNS)


def annotate_visits(cs: Clickstream) -> DataFrame:
    """The campaign table's visit-wide metrics repeated on every joined row
    (event x owner x campaign tag), with the event's sequence number."""
    events = _visit_events(cs)
    tagged = _tagged_events(cs, events)
    metrics = _owned_visit_metrics(cs, tagged)
    keyed = tagged.select(
        F.col("visit_id").alias("k_visit"),
        F.col("cookie_id").alias("k_cookie"),
        F.col("campaign_name").alias("k_campaign"),
        "sequence_number",
    )
    joined = keyed.join(
        metrics,
        (F.col("k_visit") == F.col("visit_id"))
        & (F.col("k_cookie") == F.col("cookie_id"))
        & F.col("k_campaign").eqNullSafe(F.col("campaign_name")),
        "inner",
    )
    return joined.select(
        "user_id",
        "visit_id",
        "sequence_number",
        "visit_start_time",
        "page_views",
        "cart_adds",
        "purchase_flag",
        "campaign_name",
        "impression",
        "click",
    )


def cart_items(cs: Clickstream, table: DataFrame | None = None) -> DataFrame:
    """One row per item of each campaign-table cart list (split on ``', '``), carrying the
    row's columns plus ``product``; rows with no cart give none."""
    table = table if table is not None else campaign_to_cart(cs)
    return table.withColumn("product", F.explode(F.split("cart_products", ", ")))


def visit_summary(cs: Clickstream) -> DataFrame:
    """One row per visit of a registered cookie: the cookie's latest owner, the visit's start,
    its page views, cart adds, purchase flag, the campaign running at its start (latest start
    wins on overlap, then the highest id), its impressions and clicks, and its cart list."""
    events = _visit_events(cs)
    named = events.join(cs.pages.select("page_id", "page_name"), "page_id", "left")
    t = F.col("event_type")
    per_visit = named.groupBy("visit_id").agg(
        F.min("cookie_id").alias("cookie_id"),
        F.min("event_time").alias("visit_start_time"),
        F.count_if(t == PAGE_VIEW_CODE).alias("page_views"),
        F.count_if(t == CART_ADD_CODE).alias("cart_adds"),
        F.bool_or(t == PURCHASE_CODE).cast("int").alias("purchase_flag"),
        F.count_if(t == IMPRESSION_CODE).alias("impression"),
        F.count_if(t == CLICK_CODE).alias("click"),
        F.sort_array(F.collect_list(_cart_entry())).alias("cart"),
    )
    owned = with_latest_owner(per_visit, cs.users)
    dated = with_day_campaigns(owned, "visit_start_time", cs.campaigns)
    return dated.select(
        "user_id",
        "visit_id",
        "visit_start_time",
        "page_views",
        "cart_adds",
        "purchase_flag",
        running_at("visit_start_time")["campaign_name"].alias("campaign_name"),
        "impression",
        "click",
        _join_cart_list(F.col("cart")).alias("cart_products"),
    )


def campaign_to_cart_saved(spark, path: str) -> DataFrame:
    """Build the campaign table from the tables under ``path``, save it under the shared work
    folder and return the saved table."""
    name = "campaign_to_cart"
    tables = {name: campaign_to_cart(load_clickstream(spark, path))}
    return save_tables(tables, saved_location(spark, name, path))[name]


campaign_to_cart_job = campaign_to_cart_saved
annotate_visits_job = on_tables(annotate_visits)
cart_sequence_job = on_tables(cart_sequence)
cart_items_job = on_tables(cart_items)
visit_summary_job = on_tables(visit_summary)


def tag_campaigns_job(spark, path: str) -> DataFrame:
    """Load the tables under ``path`` and tag each event with its campaigns."""
    from shoptrail.operators.campaigns import tag_campaigns

    return tag_campaigns(load_clickstream(spark, path))


# --- The same results as plain SQL over the five tables (DuckDB dialect) -------------------

CART_LISTS_SQL = f"""
    SELECT e.visit_id, string_agg(ph.page_name, ', ' ORDER BY e.sequence_number)
        AS cart_products
    FROM ({DISTINCT_EVENTS}) e JOIN page_hierarchy ph ON e.page_id = ph.page_id
    WHERE e.event_type = 2
    GROUP BY e.visit_id
"""

_JOINED_ROWS_SQL = f"""
    SELECT o.user_id, e.visit_id, e.sequence_number, e.event_type, e.event_time,
           c.campaign_id, c.campaign_name
    FROM ({DISTINCT_EVENTS}) e
    JOIN (SELECT DISTINCT cookie_id, user_id FROM shop_users) o ON e.cookie_id = o.cookie_id
    LEFT JOIN campaign_identifier c
        ON e.event_time > c.start_date AND e.event_time < c.end_date
"""

_VISIT_WIDE_SQL = """
    SELECT visit_id, min(event_time) AS visit_start_time,
        CAST(count(*) FILTER (WHERE event_type = 1) AS BIGINT) AS page_views,
        CAST(count(*) FILTER (WHERE event_type = 2) AS BIGINT) AS cart_adds,
        CAST(max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS INTEGER) AS purchase_flag,
        CAST(sum(CASE WHEN campaign_id IS NOT NULL THEN CAST(event_type = 4 AS INTEGER) END)
            AS BIGINT) AS impression,
        CAST(sum(CASE WHEN campaign_id IS NOT NULL THEN CAST(event_type = 5 AS INTEGER) END)
            AS BIGINT) AS click
    FROM joined GROUP BY visit_id
"""

CAMPAIGN_TO_CART_SQL = f"""
WITH joined AS ({_JOINED_ROWS_SQL}),
visit AS ({_VISIT_WIDE_SQL}),
tags AS (SELECT DISTINCT user_id, visit_id, campaign_name FROM joined),
carts AS ({CART_LISTS_SQL})
SELECT t.user_id, t.visit_id, v.visit_start_time, v.page_views, v.cart_adds, v.purchase_flag,
       t.campaign_name, v.impression, v.click, c.cart_products
FROM tags t JOIN visit v ON t.visit_id = v.visit_id
LEFT JOIN carts c ON t.visit_id = c.visit_id
"""

ANNOTATE_VISITS_SQL = f"""
WITH joined AS ({_JOINED_ROWS_SQL}),
visit AS ({_VISIT_WIDE_SQL})
SELECT j.user_id, j.visit_id, j.sequence_number, v.visit_start_time, v.page_views,
       v.cart_adds, v.purchase_flag, j.campaign_name, v.impression, v.click
FROM joined j JOIN visit v ON j.visit_id = v.visit_id
"""

CART_SEQUENCE_SQL = f"""
SELECT e.visit_id, e.cookie_id,
       string_agg(CAST(e.sequence_number AS VARCHAR), ', ' ORDER BY e.sequence_number)
           AS sequence_str,
       string_agg(ph.page_name, ', ' ORDER BY e.sequence_number) AS product_str
FROM ({DISTINCT_EVENTS}) e JOIN page_hierarchy ph ON e.page_id = ph.page_id
WHERE e.event_type = 2
GROUP BY e.visit_id, e.cookie_id
"""

CART_ITEMS_SQL = f"""
SELECT *, unnest(string_split(cart_products, ', ')) AS product
FROM ({CAMPAIGN_TO_CART_SQL}) ctc
WHERE cart_products IS NOT NULL
"""

TAG_CAMPAIGNS_SQL = f"""
SELECT e.*, c.campaign_id, c.campaign_name
FROM ({DISTINCT_EVENTS}) e
LEFT JOIN campaign_identifier c ON e.event_time > c.start_date AND e.event_time < c.end_date
"""

VISIT_SUMMARY_SQL = f"""
WITH ev AS ({DISTINCT_EVENTS}),
owner AS (
    SELECT cookie_id, arg_max(user_id, (start_date, user_id)) AS user_id
    FROM shop_users GROUP BY cookie_id
),
visit AS (
    SELECT visit_id, min(cookie_id) AS cookie_id, min(event_time) AS visit_start_time,
        CAST(count(*) FILTER (WHERE event_type = 1) AS BIGINT) AS page_views,
        CAST(count(*) FILTER (WHERE event_type = 2) AS BIGINT) AS cart_adds,
        CAST(max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS INTEGER) AS purchase_flag,
        CAST(count(*) FILTER (WHERE event_type = 4) AS BIGINT) AS impression,
        CAST(count(*) FILTER (WHERE event_type = 5) AS BIGINT) AS click
    FROM ev GROUP BY visit_id
),
running AS (
    SELECT v.visit_id, c.campaign_name,
        row_number() OVER (PARTITION BY v.visit_id
                           ORDER BY c.start_date DESC, c.campaign_id DESC) AS rn
    FROM visit v JOIN campaign_identifier c
        ON v.visit_start_time >= c.start_date AND v.visit_start_time <= c.end_date
),
carts AS ({CART_LISTS_SQL})
SELECT o.user_id, v.visit_id, v.visit_start_time, v.page_views, v.cart_adds, v.purchase_flag,
       r.campaign_name, v.impression, v.click, ct.cart_products
FROM visit v
JOIN owner o ON v.cookie_id = o.cookie_id
LEFT JOIN running r ON r.visit_id = v.visit_id AND r.rn = 1
LEFT JOIN carts ct ON ct.visit_id = v.visit_id
"""
