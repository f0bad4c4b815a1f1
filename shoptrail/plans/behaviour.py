"""User behaviour: users, cookies, visits per month, event mix, purchase and checkout shares,
top pages and category activity.

Several figures are per-visit questions ("does the visit contain a purchase?"). They share one
visit-grain aggregation, :func:`visit_behaviour`, built with partial aggregation: repeated
deliveries cannot change a yes/no flag, so no separate deduplication shuffle is needed, and the
only exact count (purchase events) is a distinct count of sequence numbers per visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.calendar import month_label, month_start
from shoptrail.functions.ratios import pct, rounded_mean_units, units_to_double
from shoptrail.operators.events import (
    ADD_TO_CART,
    PAGE_VIEW,
    PURCHASE,
    distinct_events,
    named_events,
    page_events,
)
from shoptrail.plans.funnel import visit_key_counts
from shoptrail.plans.runner import on_tables
from shoptrail.plans.sqltext import DISTINCT_EVENTS, NAMED_EVENTS, PAGE_EVENTS, pct_sql
from shoptrail.sources.tables import Clickstream


def user_count(cs: Clickstream) -> DataFrame:
    """Number of distinct registered users."""
    return cs.users.agg(F.count_distinct("user_id").alias("num_users"))


def avg_cookies_per_user(cs: Clickstream) -> DataFrame:
    """Mean number of cookie rows per user (identical rows once), rounded half away from zero
    to a whole number."""
    per_user = cs.users.dropDuplicates().groupBy("user_id").agg(F.count("*").alias("n"))
    mean = rounded_mean_units(F.sum("n"), F.count("*"))
    return per_user.agg(units_to_double(mean, 0).alias("avg_cookies"))


def _visit_months(cs: Clickstream) -> DataFrame:
    """Distinct (visit, cookie, month) of the events, reduced before meeting the users table so
    that a very active cookie brings one row per visit and month, not one per event."""
    return cs.events.select(
        "visit_id", "cookie_id", month_start("event_time").alias("month_date")
    ).dropDuplicates()


def monthly_visits_by_user(cs: Clickstream) -> DataFrame:
    """Distinct visits per calendar month and owning user, sorted by month then user."""
    owners = cs.users.select("cookie_id", "user_id").dropDuplicates()
    joined = _visit_months(cs).join(owners, "cookie_id", "inner")
    counts = joined.groupBy("month_date", "user_id").agg(
        F.count_distinct("visit_id").alias("num_visits")
    )
    return counts.select(
        month_label("month_date").alias("month_of_year"), "month_date", "user_id", "num_visits"
    ).orderBy("month_date", "user_id")


def monthly_visits(cs: Clickstream) -> DataFrame:
    """Distinct visits of registered cookies per calendar month, across all users."""
    known = cs.users.select("cookie_id")
    visits = _visit_months(cs).join(known, "cookie_id", "left_semi")
    counts = visits.groupBy("month_date").agg(F.count_distinct("visit_id").alias("num_visits"))
    return counts.select(month_label("month_date").alias("month_of_year"), "month_date", "num_visits")


def events_by_type(cs: Clickstream) -> DataFrame:
    """Number of distinct events per event type code, known or not."""
    events = distinct_events(cs.events, ["event_type"])
    return events.groupBy("event_type").agg(F.count("*").alias("num_events")).select(
        "num_events", "event_type"
    )


def visit_behaviour(cs: Clickstream, checkout_page: int = 12) -> DataFrame:
    """One row per visit: whether it has events of a known type (``known``), its number of
    purchase events, whether it purchases, whether a known event sits on a page whose id
    contains the checkout page's digits, and whether it views the checkout page itself."""
    events = cs.events.select("visit_id", "sequence_number", "page_id", "event_type")
    names = cs.event_types.select("event_type", "event_name")
    tagged = events.join(names, "event_type", "left")
    name, page = F.col("event_name"), F.col("page_id")
    known = name.isNotNull()

    def any_of(condition):
        return F.bool_or(F.coalesce(condition, F.lit(False)))

    return tagged.groupBy("visit_id").agg(
        any_of(known).alias("known"),
        F.count_distinct(F.when(name == PURCHASE, F.col("sequence_number"))).alias(
            "purchase_events"
        ),
        any_of(name == PURCHASE).alias("purchases"),
        any_of(known & page.cast("string").contains(str(checkout_page))).alias("touches_checkout"),
        any_of((name == PAGE_VIEW) & (page == checkout_page)).alias("views_checkout"),
    )


def behaviour_totals(cs: Clickstream, checkout_page: int = 12) -> DataFrame:
    """One row of visit counts behind the purchase and checkout shares."""
    visits = visit_behaviour(cs, checkout_page)
    known, bought = F.col("known"), F.col("purchases")
    return visits.agg(
        F.count("*").alias("all_visits"),
        F.count_if(known).alias("known_visits"),
        F.sum(F.when(known, F.col("purchase_events")).otherwise(0)).alias("purchase_events"),
        F.count_if(bought).alias("purchasing_visits"),
        F.count_if(F.col("touches_checkout") & ~bought).alias("checkout_no_purchase"),
        F.count_if(F.col("views_checkout") & ~bought).alias("exact_checkout_no_purchase"),
    )


def purchase_visit_pct(cs: Clickstream) -> DataFrame:
    """Purchase events as a percentage of visits (a visit with two purchases counts twice)."""
    totals = behaviour_totals(cs)
    return totals.select(
        pct(F.col("purchase_events"), F.col("known_visits"), 2).alias(
            "percent_of_visits_with_purchase"
        )
    )


def purchase_visit_pct_distinct(cs: Clickstream) -> DataFrame:
    """Percentage of visits with at least one purchase event."""
    totals = behaviour_totals(cs)
    return totals.select(
        pct(F.col("purchasing_visits"), F.col("known_visits"), 2).alias(
            "percent_of_visits_with_purchase"
        )
    )


def checkout_abandon_pct(cs: Clickstream, checkout_page: int = 12) -> DataFrame:
    """Visits touching a page whose id contains the checkout page's digits without a purchase,
    over all visits (the original analysis's substring test)."""
    totals = behaviour_totals(cs, checkout_page)
    return totals.select(
        pct(F.col("checkout_no_purchase"), F.col("all_visits"), 2).alias(
            "percent_checkout_visits_without_purchase"
        )
    )


def checkout_abandon_pct_exact(cs: Clickstream, checkout_page: int = 12) -> DataFrame:
    """Visits viewing the checkout page itself without a purchase, over all visits."""
    totals = behaviour_totals(cs, checkout_page)
    return totals.select(
        pct(F.col("exact_checkout_no_purchase"), F.col("all_visits"), 2).alias(
            "percent_checkout_visits_without_purchase"
        )
    )


def _top_pages(events: DataFrame, k: int) -> DataFrame:
    counts = events.groupBy("page_id").agg(F.count("*").alias("num_page_views"))
    ordered = counts.orderBy(F.desc("num_page_views"), F.asc_nulls_last("page_id"))
    return ordered.limit(k).select("num_page_views", "page_id")


def top_pages(cs: Clickstream, k: int = 3) -> DataFrame:
    """The ``k`` pages with the most events of any known type (NULL page is one group)."""
    return _top_pages(named_events(cs, ["page_id"]), k)


def top_pages_by_views(cs: Clickstream, k: int = 3) -> DataFrame:
    """The ``k`` pages with the most page-view events."""
    views = named_events(cs, ["page_id"]).where(F.col("event_name") == PAGE_VIEW)
    return _top_pages(views, k)


def _category_counts(cs: Clickstream, views_of_any_type: bool) -> DataFrame:
    events = page_events(cs, ["visit_id", "sequence_number"], page_columns=["product_category"])
    events = events.where(F.col("product_category").isNotNull())
    name = F.col("event_name")
    views = F.count("*") if views_of_any_type else F.count_if(name == PAGE_VIEW)
    return events.groupBy("product_category").agg(
        views.alias("num_views"),
        F.count_if(name == ADD_TO_CART).alias("num_add_to_cart_events"),
    )


def category_activity(cs: Clickstream) -> DataFrame:
    """Events of any type (counted as views, as in the original analysis) and cart adds per
    product category."""
    return _category_counts(cs, views_of_any_type=True)


def category_page_views(cs: Clickstream) -> DataFrame:
    """Page views and cart adds per product category."""
    return _category_counts(cs, views_of_any_type=False)


def top_purchased_products(cs: Clickstream, k: int = 3) -> DataFrame:
    """The ``k`` product pages (by name) most often added to cart in purchasing visits."""
    per_key = visit_key_counts(cs, "page_name").where(F.col("visit_purchases"))
    counts = per_key.groupBy(F.col("page_name").alias("product_page")).agg(
        F.sum("adds").alias("num_purchases")
    )
    counts = counts.where(F.col("num_purchases") > 0)
    ordered = counts.orderBy(F.desc("num_purchases"), F.asc("product_page"))
    return ordered.limit(k).select("num_purchases", "product_page")


user_count_job = on_tables(user_count)
avg_cookies_per_user_job = on_tables(avg_cookies_per_user)
monthly_visits_by_user_job = on_tables(monthly_visits_by_user)
monthly_visits_job = on_tables(monthly_visits)
events_by_type_job = on_tables(events_by_type)
purchase_visit_pct_job = on_tables(purchase_visit_pct)
purchase_visit_pct_distinct_job = on_tables(purchase_visit_pct_distinct)
checkout_abandon_pct_job = on_tables(checkout_abandon_pct)
checkout_abandon_pct_exact_job = on_tables(checkout_abandon_pct_exact)
top_pages_job = on_tables(top_pages)
top_pages_by_views_job = on_tables(top_pages_by_views)
category_activity_job = on_tables(category_activity)
category_page_views_job = on_tables(category_page_views)
top_purchased_products_job = on_tables(top_purchased_products)


# --- The same results as plain SQL over the five tables (DuckDB dialect) -------------------

USER_COUNT_SQL = "SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS num_users FROM shop_users"

AVG_COOKIES_PER_USER_SQL = """
WITH per_user AS (
    SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM shop_users) u GROUP BY user_id
)
SELECT CASE WHEN count(*) > 0 THEN
    CAST((2 * sum(n) + count(*)) // (2 * count(*)) AS DOUBLE) END AS avg_cookies
FROM per_user
"""

MONTHLY_VISITS_BY_USER_SQL = """
WITH owners AS (SELECT DISTINCT cookie_id, user_id FROM shop_users)
SELECT rpad(monthname(date_trunc('month', e.event_time)), 9, ' ') AS month_of_year,
       CAST(date_trunc('month', e.event_time) AS TIMESTAMP) AS month_date,
       o.user_id,
       CAST(count(DISTINCT e.visit_id) AS BIGINT) AS num_visits
FROM visit_events e JOIN owners o ON e.cookie_id = o.cookie_id
GROUP BY 1, 2, 3
ORDER BY 2, 3
"""

MONTHLY_VISITS_SQL = """
SELECT rpad(monthname(date_trunc('month', e.event_time)), 9, ' ') AS month_of_year,
       CAST(date_trunc('month', e.event_time) AS TIMESTAMP) AS month_date,
       CAST(count(DISTINCT e.visit_id) AS BIGINT) AS num_visits
FROM visit_events e
WHERE e.cookie_id IN (SELECT cookie_id FROM shop_users)
GROUP BY 1, 2
"""

EVENTS_BY_TYPE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS num_events, event_type
FROM ({DISTINCT_EVENTS}) e GROUP BY event_type
"""

_VISIT_FLAGS_SQL = f"""
    SELECT v.visit_id,
        EXISTS (SELECT 1 FROM named n WHERE n.visit_id = v.visit_id) AS known,
        (SELECT count(*) FROM named n
            WHERE n.visit_id = v.visit_id AND n.event_name = 'Purchase') AS purchase_events,
        EXISTS (SELECT 1 FROM named n
            WHERE n.visit_id = v.visit_id AND n.event_name = 'Purchase') AS purchases,
        EXISTS (SELECT 1 FROM named n
            WHERE n.visit_id = v.visit_id AND CAST(n.page_id AS VARCHAR) LIKE '%12%')
            AS touches_checkout,
        EXISTS (SELECT 1 FROM named n WHERE n.visit_id = v.visit_id
            AND n.event_name = 'Page View' AND n.page_id = 12) AS views_checkout
    FROM (SELECT DISTINCT visit_id FROM visit_events) v
"""

_BEHAVIOUR_TOTALS_SQL = f"""
WITH named AS ({NAMED_EVENTS}),
flags AS ({_VISIT_FLAGS_SQL})
SELECT count(*) AS all_visits,
       count(*) FILTER (WHERE known) AS known_visits,
       coalesce(sum(purchase_events) FILTER (WHERE known), 0) AS purchase_events,
       count(*) FILTER (WHERE purchases) AS purchasing_visits,
       count(*) FILTER (WHERE touches_checkout AND NOT purchases) AS checkout_no_purchase,
       count(*) FILTER (WHERE views_checkout AND NOT purchases) AS exact_checkout_no_purchase
FROM flags
"""

PURCHASE_VISIT_PCT_SQL = f"""
SELECT {pct_sql("purchase_events", "known_visits", 2)} AS percent_of_visits_with_purchase
FROM ({_BEHAVIOUR_TOTALS_SQL}) t
"""

PURCHASE_VISIT_PCT_DISTINCT_SQL = f"""
SELECT {pct_sql("purchasing_visits", "known_visits", 2)} AS percent_of_visits_with_purchase
FROM ({_BEHAVIOUR_TOTALS_SQL}) t
"""

CHECKOUT_ABANDON_PCT_SQL = f"""
SELECT {pct_sql("checkout_no_purchase", "all_visits", 2)}
    AS percent_checkout_visits_without_purchase
FROM ({_BEHAVIOUR_TOTALS_SQL}) t
"""

CHECKOUT_ABANDON_PCT_EXACT_SQL = f"""
SELECT {pct_sql("exact_checkout_no_purchase", "all_visits", 2)}
    AS percent_checkout_visits_without_purchase
FROM ({_BEHAVIOUR_TOTALS_SQL}) t
"""

TOP_PAGES_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS num_page_views, page_id
FROM ({NAMED_EVENTS}) n
GROUP BY page_id
ORDER BY num_page_views DESC, page_id ASC NULLS LAST
LIMIT 3
"""

TOP_PAGES_BY_VIEWS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS num_page_views, page_id
FROM ({NAMED_EVENTS}) n
WHERE event_name = 'Page View'
GROUP BY page_id
ORDER BY num_page_views DESC, page_id ASC NULLS LAST
LIMIT 3
"""

CATEGORY_ACTIVITY_SQL = f"""
SELECT product_category,
       CAST(count(*) AS BIGINT) AS num_views,
       CAST(count(*) FILTER (WHERE event_name = 'Add to Cart') AS BIGINT)
           AS num_add_to_cart_events
FROM ({PAGE_EVENTS}) p
WHERE product_category IS NOT NULL
GROUP BY product_category
"""

CATEGORY_PAGE_VIEWS_SQL = f"""
SELECT product_category,
       CAST(count(*) FILTER (WHERE event_name = 'Page View') AS BIGINT) AS num_views,
       CAST(count(*) FILTER (WHERE event_name = 'Add to Cart') AS BIGINT)
           AS num_add_to_cart_events
FROM ({PAGE_EVENTS}) p
WHERE product_category IS NOT NULL
GROUP BY product_category
"""

TOP_PURCHASED_PRODUCTS_SQL = f"""
WITH p AS ({PAGE_EVENTS}),
buying AS (SELECT DISTINCT visit_id FROM p WHERE event_name = 'Purchase')
SELECT CAST(count(*) AS BIGINT) AS num_purchases, page_name AS product_page
FROM p
WHERE event_name = 'Add to Cart' AND visit_id IN (SELECT visit_id FROM buying)
GROUP BY page_name
ORDER BY num_purchases DESC, product_page ASC
LIMIT 3
"""
