"""Product funnel: views, cart adds, abandoned adds and purchased adds per product or category.

A visit *purchases* if any of its events (with a known type and page) is a purchase, before or
after the add; it is *abandoned* if it has a cart add and no purchase. Repeated adds each count.

Plan: the events are deduplicated with one shuffle by visit, reduced to one row per
(visit, key) with partial counts, given the visit's purchase flag by a window over the visit
(same partitioning, no new shuffle), and summed per key; only small partial sums cross the
second shuffle. Nothing is collected per key, so a very popular product costs no more than any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.calendar import month_start
from shoptrail.functions.ratios import (
    pct,
    pct_units,
    rounded_decimal,
    rounded_mean_units,
    units_to_double,
)
from shoptrail.operators.events import ADD_TO_CART, PAGE_VIEW, PURCHASE, page_events
from shoptrail.plans.runner import on_tables
from shoptrail.plans.sqltext import PAGE_EVENTS, pct_sql, pct_units_sql
from shoptrail.sources.tables import Clickstream

COUNT_COLUMNS = [
    "num_page_views",
    "num_times_added_to_cart",
    "num_times_not_purchased",
    "num_times_purchased",
]


def visit_key_counts(cs: Clickstream, key: str, by_month: bool = False) -> DataFrame:
    """One row per (visit, ``key`` value[, month]) with the visit's page views and cart adds on
    that key, and the visit-wide flags ``visit_purchases`` and ``visit_abandoned``.

    ``key`` is a page attribute (``product_id``, ``product_category`` or ``page_name``); rows
    with a NULL key are kept, since purchases sit on pages without products.
    """
    cols = ["visit_id", "sequence_number"] + (["event_time"] if by_month else [])
    events = page_events(cs, cols, page_columns=[key])
    group = ["visit_id", key]
    if by_month:
        events = events.withColumn("month_date", month_start("event_time"))
        group.append("month_date")
    name = F.col("event_name")
    per_key = events.groupBy(*group).agg(
        F.count_if(name == PAGE_VIEW).alias("views"),
        F.count_if(name == ADD_TO_CART).alias("adds"),
        F.bool_or(name == PURCHASE).alias("has_purchase"),
    )
    visit = Window.partitionBy("visit_id")
    flagged = per_key.withColumn("visit_purchases", F.bool_or("has_purchase").over(visit))
    adds_any = F.bool_or(F.col("adds") > 0).over(visit)
    return flagged.withColumn("visit_abandoned", adds_any & ~F.col("visit_purchases"))


def funnel_counts(cs: Clickstream, by: str, keep_both: bool, by_month: bool = False) -> DataFrame:
    """Funnel counts per non-NULL ``by`` value (and month). With ``keep_both`` only keys seen
    in both an abandoned and a purchasing visit are kept."""
    per_key = visit_key_counts(cs, by, by_month).where(F.col(by).isNotNull())
    bought = F.col("visit_purchases")
    group = [by] + (["month_date"] if by_month else [])
    sums = per_key.groupBy(*group).agg(
        F.sum("views").alias("num_page_views"),
        F.sum("adds").alias("num_times_added_to_cart"),
        F.sum(F.when(~bought, F.col("adds")).otherwise(0)).alias("num_times_not_purchased"),
        F.sum(F.when(bought, F.col("adds")).otherwise(0)).alias("num_times_purchased"),
        F.bool_or("visit_abandoned").alias("in_abandoned"),
        F.bool_or("visit_purchases").alias("in_purchasing"),
    )
    if keep_both:
        sums = sums.where(F.col("in_abandoned") & F.col("in_purchasing"))
    return sums.select(*group, *COUNT_COLUMNS)


def product_stats(cs: Clickstream) -> DataFrame:
    """Per product: page views, cart adds, adds in visits without a purchase and adds in
    purchasing visits; only products seen in both an abandoned and a purchasing visit."""
    return funnel_counts(cs, "product_id", keep_both=True)


def product_category_stats(cs: Clickstream) -> DataFrame:
    """The product funnel per product category (compared exactly), computed from the events
    rather than rolled up from products."""
    return funnel_counts(cs, "product_category", keep_both=True)


def funnel_complete(cs: Clickstream, by: str = "product_id") -> DataFrame:
    """The funnel keeping every product (or category) with any event."""
    return funnel_counts(cs, by, keep_both=False)


def monthly_product_funnel(cs: Clickstream) -> DataFrame:
    """The complete product funnel split by the calendar month of each event; purchase and
    abandonment are still judged over the whole visit."""
    counts = funnel_counts(cs, "product_id", keep_both=False, by_month=True)
    return counts.select("month_date", "product_id", *COUNT_COLUMNS)


def _named_products(stats: DataFrame, cs: Clickstream) -> DataFrame:
    pages = cs.pages.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("page_name").alias("product")
    )
    return stats.join(pages, "product_id", "inner")


def top_product(cs: Clickstream, stats: DataFrame | None = None) -> DataFrame:
    """The product leading by views, then cart adds, then purchases (ties: name, then id)."""
    named = _named_products(stats if stats is not None else product_stats(cs), cs)
    ordered = named.orderBy(
        F.desc("num_page_views"),
        F.desc("num_times_added_to_cart"),
        F.desc("num_times_purchased"),
        F.asc("product"),
        F.asc("product_id"),
    )
    return ordered.limit(1).select("product")


def _best_rate(named: DataFrame, rate_name: str, num: str, den: str) -> DataFrame:
    rated = named.withColumn(rate_name, pct(F.col(num), F.col(den), 1))
    ordered = rated.orderBy(F.desc_nulls_last(rate_name), F.asc("product"), F.asc("product_id"))
    return ordered.limit(1).select("product", rate_name)


def most_abandoned_product(cs: Clickstream, stats: DataFrame | None = None) -> DataFrame:
    """The product with the highest share of cart adds not purchased (1 decimal)."""
    named = _named_products(stats if stats is not None else product_stats(cs), cs)
    return _best_rate(
        named, "abandonment_rate", "num_times_not_purchased", "num_times_added_to_cart"
    )


def best_view_to_purchase(cs: Clickstream, stats: DataFrame | None = None) -> DataFrame:
    """The product with the highest ratio of purchased adds to page views (1 decimal)."""
    named = _named_products(stats if stats is not None else product_stats(cs), cs)
    return _best_rate(
        named, "purchase_view_percentage", "num_times_purchased", "num_page_views"
    )


def _mean_of_rounded_rates(cs: Clickstream, stats: DataFrame, num: str, den: str) -> DataFrame:
    products = cs.pages.where(F.col("product_id").isNotNull()).select("product_id")
    listed = stats.join(products.distinct(), "product_id", "left_semi")
    rates = listed.select(pct_units(F.col(num), F.col(den), 2).alias("r"))
    mean = rounded_mean_units(F.sum("r"), F.count("r"))
    return rates.agg(units_to_double(mean, 2).alias("avg_conversion_rate"))


def _mean_rate_rounded_once(stats: DataFrame, num: str, den: str) -> DataFrame:
    ratio = F.when(
        F.col(den) > 0,
        F.col(num).cast("decimal(20,0)") / F.col(den).cast("decimal(20,0)"),
    )
    return stats.agg(
        rounded_decimal(F.avg(ratio) * F.lit(100), 2).alias("avg_conversion_rate")
    )


def avg_view_to_cart_product(cs: Clickstream, stats: DataFrame | None = None) -> DataFrame:
    """Unweighted mean over products of the view-to-cart rate, each rate rounded first."""
    stats = stats if stats is not None else product_stats(cs)
    return _mean_of_rounded_rates(cs, stats, "num_times_added_to_cart", "num_page_views")


def avg_view_to_cart_category(cs: Clickstream, stats: DataFrame | None = None) -> DataFrame:
    """Unweighted mean over categories of the view-to-cart rate, rounded once."""
    stats = stats if stats is not None else product_category_stats(cs)
    return _mean_rate_rounded_once(stats, "num_times_added_to_cart", "num_page_views")


def avg_cart_to_purchase_product(cs: Clickstream, stats: DataFrame | None = None) -> DataFrame:
    """Unweighted mean over products of the cart-to-purchase rate, each rounded first."""
    stats = stats if stats is not None else product_stats(cs)
    return _mean_of_rounded_rates(cs, stats, "num_times_purchased", "num_times_added_to_cart")


def avg_cart_to_purchase_category(
    cs: Clickstream, stats: DataFrame | None = None
) -> DataFrame:
    """Unweighted mean over categories of the cart-to-purchase rate, rounded once."""
    stats = stats if stats is not None else product_category_stats(cs)
    return _mean_rate_rounded_once(stats, "num_times_purchased", "num_times_added_to_cart")


def product_leaders(cs: Clickstream, stats: DataFrame | None = None) -> DataFrame:
    """The leading product for each of views, cart adds and purchases, with its count
    (ties: product name, then product id). Each leader is a partial-aggregated minimum, so no
    product list is gathered in one place."""
    named = _named_products(stats if stats is not None else product_stats(cs), cs)
    metrics = named.select(
        "product",
        "product_id",
        F.inline(
            F.array(
                F.struct(F.lit("views").alias("metric"), F.col("num_page_views").alias("value")),
                F.struct(
                    F.lit("cart_adds").alias("metric"),
                    F.col("num_times_added_to_cart").alias("value"),
                ),
                F.struct(
                    F.lit("purchases").alias("metric"),
                    F.col("num_times_purchased").alias("value"),
                ),
            )
        ),
    )
    best = F.min(
        F.struct((-F.col("value")).alias("neg"), F.col("product"), F.col("product_id"))
    )
    leaders = metrics.groupBy("metric").agg(best.alias("b"))
    return leaders.select(
        "metric", F.col("b.product").alias("product"), (-F.col("b.neg")).alias("value")
    )


STAGES = ["product_view", "cart_add", "checkout", "purchase"]


def ordered_checkout_funnel(cs: Clickstream, checkout_page: int = 12) -> DataFrame:
    """Visits reaching, in sequence order, a product page view, then a cart add, then a view of
    the checkout page, then a purchase; with each stage's share of the previous one.

    Each visit's events are reduced to a 4-bit mask of the stages they could advance, sorted by
    sequence number, and folded by a small state machine: the greedy first match after the
    previous stage is exactly what an ordered funnel requires.
    """
    events = page_events(cs, ["visit_id", "sequence_number"], page_columns=["product_id"])
    name, page = F.col("event_name"), F.col("page_id")
    mask = (
        F.when((name == PAGE_VIEW) & F.col("product_id").isNotNull(), 1).otherwise(0)
        + F.when(name == ADD_TO_CART, 2).otherwise(0)
        + F.when((name == PAGE_VIEW) & (page == checkout_page), 4).otherwise(0)
        + F.when(name == PURCHASE, 8).otherwise(0)
    )
    steps = events.select("visit_id", F.struct("sequence_number", mask.alias("mask")).alias("s"))
    steps = steps.where(F.col("s.mask") > 0)
    per_visit = steps.groupBy("visit_id").agg(F.sort_array(F.collect_list("s")).alias("steps"))
    reached = per_visit.select(
        F.expr(
            "aggregate(steps, 0, (acc, x) -> "
            "IF(acc < 4 AND (x.mask & shiftleft(1, acc)) <> 0, acc + 1, acc))"
        ).alias("stage")
    )
    counts = reached.agg(
        *[F.count_if(F.col("stage") >= k).alias(f"n{k}") for k in range(1, 5)]
    )
    rows = []
    for k, stage_name in enumerate(STAGES, start=1):
        previous = pct(F.col(f"n{k}"), F.col(f"n{k - 1}"), 2) if k > 1 else F.lit(None)
        rows.append(
            F.struct(
                F.lit(k).alias("stage"),
                F.lit(stage_name).alias("stage_name"),
                F.col(f"n{k}").alias("num_visits"),
                previous.cast("double").alias("pct_of_previous"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def funnel_drop_off(cs: Clickstream, checkout_page: int = 12) -> DataFrame:
    """Per product category, the ordered funnel of :func:`ordered_checkout_funnel` run on that
    category's products: visits reaching each stage, visits leaving after it without reaching
    the next, and that loss as a share of the stage.

    A visit enters a category's funnel with a page view of one of its products, advances with a
    cart add of one of its products, then with a checkout view and a purchase, which count for
    every category of the visit. Each visit's relevant events are collected once, in sequence
    order, and folded per category with higher-order functions, so nothing is shuffled twice.
    """
    events = page_events(
        cs, ["visit_id", "sequence_number"], page_columns=["product_id", "product_category"]
    )
    name, page = F.col("event_name"), F.col("page_id")
    in_category = F.col("product_id").isNotNull() & F.col("product_category").isNotNull()
    category_mask = F.when((name == PAGE_VIEW) & in_category, 1).otherwise(0) + F.when(
        (name == ADD_TO_CART) & in_category, 2
    ).otherwise(0)
    visit_mask = F.when((name == PAGE_VIEW) & (page == checkout_page), 4).otherwise(0) + F.when(
        name == PURCHASE, 8
    ).otherwise(0)

    def step(mask, category):
        return F.when(
            mask > 0,
            F.struct(
                F.col("sequence_number").alias("sequence_number"),
                mask.alias("mask"),
                category.alias("category"),
            ),
        )

    # An event advances its category's stages and, separately, the stages shared by the visit.
    both = F.array(
        step(category_mask, F.col("product_category")),
        step(visit_mask, F.lit(None).cast("string")),
    )
    steps = events.select("visit_id", F.explode(F.filter(both, lambda x: x.isNotNull())).alias("s"))
    per_visit = steps.groupBy("visit_id").agg(F.sort_array(F.collect_list("s")).alias("steps"))
    folded = per_visit.select(
        F.explode(
            F.expr(
                "transform(array_distinct(transform(filter(steps, x -> (x.mask & 1) <> 0), "
                "x -> x.category)), c -> named_struct('category', c, 'stage', "
                "aggregate(steps, 0, (acc, x) -> IF(acc < 4 "
                "AND (x.category = c OR x.category IS NULL) "
                "AND (x.mask & shiftleft(1, acc)) <> 0, acc + 1, acc))))"
            )
        ).alias("f")
    )
    counts = folded.groupBy(F.col("f.category").alias("product_category")).agg(
        *[F.count_if(F.col("f.stage") >= k).alias(f"n{k}") for k in range(1, 5)]
    )
    rows = []
    for k, stage_name in enumerate(STAGES, start=1):
        left = F.col(f"n{k}") - F.col(f"n{k + 1}") if k < 4 else F.lit(None).cast("long")
        rows.append(
            F.struct(
                F.lit(k).alias("stage"),
                F.lit(stage_name).alias("stage_name"),
                F.col(f"n{k}").alias("num_visits"),
                left.alias("left_after"),
                pct(left, F.col(f"n{k}"), 2).cast("double").alias("drop_off_pct"),
            )
        )
    return counts.select("product_category", F.inline(F.array(*rows)))


product_stats_job = on_tables(product_stats)
funnel_drop_off_job = on_tables(funnel_drop_off)
product_category_stats_job = on_tables(product_category_stats)
funnel_complete_job = on_tables(funnel_complete)
monthly_product_funnel_job = on_tables(monthly_product_funnel)
top_product_job = on_tables(top_product)
most_abandoned_product_job = on_tables(most_abandoned_product)
best_view_to_purchase_job = on_tables(best_view_to_purchase)
avg_view_to_cart_product_job = on_tables(avg_view_to_cart_product)
avg_view_to_cart_category_job = on_tables(avg_view_to_cart_category)
avg_cart_to_purchase_product_job = on_tables(avg_cart_to_purchase_product)
avg_cart_to_purchase_category_job = on_tables(avg_cart_to_purchase_category)
product_leaders_job = on_tables(product_leaders)
ordered_checkout_funnel_job = on_tables(ordered_checkout_funnel)


# --- The same results as plain SQL over the five tables (DuckDB dialect) -------------------


def _funnel_sql(key: str, keep_both: bool, by_month: bool = False) -> str:
    month = "date_trunc('month', te.event_time)::TIMESTAMP" if by_month else None
    group = f"te.{key}" + (f", {month}" if month else "")
    select_keys = (f"{month} AS month_date, " if month else "") + f"te.{key}"
    keep = "WHERE in_abandoned AND in_purchasing" if keep_both else ""
    return f"""
WITH te AS ({PAGE_EVENTS}),
visit_flags AS (
    SELECT visit_id,
           bool_or(event_name = 'Purchase') AS purchased,
           bool_or(event_name = 'Add to Cart') AS added
    FROM te GROUP BY visit_id
),
counted AS (
    SELECT {select_keys},
        CAST(count(*) FILTER (WHERE te.event_name = 'Page View') AS BIGINT) AS num_page_views,
        CAST(count(*) FILTER (WHERE te.event_name = 'Add to Cart') AS BIGINT)
            AS num_times_added_to_cart,
        CAST(count(*) FILTER (WHERE te.event_name = 'Add to Cart' AND NOT vf.purchased)
            AS BIGINT) AS num_times_not_purchased,
        CAST(count(*) FILTER (WHERE te.event_name = 'Add to Cart' AND vf.purchased) AS BIGINT)
            AS num_times_purchased,
        bool_or(vf.added AND NOT vf.purchased) AS in_abandoned,
        bool_or(vf.purchased) AS in_purchasing
    FROM te JOIN visit_flags vf ON te.visit_id = vf.visit_id
    WHERE te.{key} IS NOT NULL
    GROUP BY {group}
)
SELECT {"month_date, " if by_month else ""}{key}, num_page_views, num_times_added_to_cart,
       num_times_not_purchased, num_times_purchased
FROM counted {keep}
"""


PRODUCT_STATS_SQL = _funnel_sql("product_id", keep_both=True)
PRODUCT_CATEGORY_STATS_SQL = _funnel_sql("product_category", keep_both=True)
FUNNEL_COMPLETE_SQL = _funnel_sql("product_id", keep_both=False)
MONTHLY_PRODUCT_FUNNEL_SQL = _funnel_sql("product_id", keep_both=False, by_month=True)

_NAMED_PRODUCTS_SQL = f"""
    SELECT ps.*, ph.page_name AS product
    FROM ({PRODUCT_STATS_SQL}) ps JOIN page_hierarchy ph ON ps.product_id = ph.product_id
"""

TOP_PRODUCT_SQL = f"""
SELECT product FROM ({_NAMED_PRODUCTS_SQL}) n
ORDER BY num_page_views DESC, num_times_added_to_cart DESC, num_times_purchased DESC,
         product ASC, product_id ASC
LIMIT 1
"""

MOST_ABANDONED_PRODUCT_SQL = f"""
SELECT product, abandonment_rate FROM (
    SELECT product, product_id,
        {pct_sql("num_times_not_purchased", "num_times_added_to_cart", 1)} AS abandonment_rate
    FROM ({_NAMED_PRODUCTS_SQL}) n
) r
ORDER BY abandonment_rate DESC NULLS LAST, product ASC, product_id ASC
LIMIT 1
"""

BEST_VIEW_TO_PURCHASE_SQL = f"""
SELECT product, purchase_view_percentage FROM (
    SELECT product, product_id,
        {pct_sql("num_times_purchased", "num_page_views", 1)} AS purchase_view_percentage
    FROM ({_NAMED_PRODUCTS_SQL}) n
) r
ORDER BY purchase_view_percentage DESC NULLS LAST, product ASC, product_id ASC
LIMIT 1
"""


def _mean_rounded_rates_sql(num: str, den: str) -> str:
    return f"""
WITH rates AS (
    SELECT {pct_units_sql(num, den, 2)} AS r
    FROM ({PRODUCT_STATS_SQL}) ps
    WHERE ps.product_id IN (SELECT product_id FROM page_hierarchy WHERE product_id IS NOT NULL)
)
SELECT CASE WHEN count(r) > 0 THEN
    CAST((2 * sum(r) + count(r)) // (2 * count(r)) AS DOUBLE) / 100 END AS avg_conversion_rate
FROM rates
"""


def _mean_rate_once_sql(num: str, den: str) -> str:
    # Ratios carried as integers scaled by 10^18, then the mean rounded half away from zero.
    return f"""
WITH ratios AS (
    SELECT (CAST({num} AS HUGEINT) * 1000000000000000000) // {den} AS scaled
    FROM ({PRODUCT_CATEGORY_STATS_SQL}) pcs WHERE {den} > 0
)
SELECT CASE WHEN count(*) > 0 THEN CAST(
    (2 * sum(scaled) * 10000 + count(*) * CAST(1000000000000000000 AS HUGEINT))
    // (2 * count(*) * CAST(1000000000000000000 AS HUGEINT)) AS DOUBLE) / 100 END
    AS avg_conversion_rate
FROM ratios
"""


AVG_VIEW_TO_CART_PRODUCT_SQL = _mean_rounded_rates_sql("num_times_added_to_cart", "num_page_views")
AVG_CART_TO_PURCHASE_PRODUCT_SQL = _mean_rounded_rates_sql(
    "num_times_purchased", "num_times_added_to_cart"
)
AVG_VIEW_TO_CART_CATEGORY_SQL = _mean_rate_once_sql("num_times_added_to_cart", "num_page_views")
AVG_CART_TO_PURCHASE_CATEGORY_SQL = _mean_rate_once_sql(
    "num_times_purchased", "num_times_added_to_cart"
)

PRODUCT_LEADERS_SQL = f"""
WITH n AS ({_NAMED_PRODUCTS_SQL}),
m AS (
    SELECT 'views' AS metric, product, product_id, num_page_views AS value FROM n
    UNION ALL SELECT 'cart_adds', product, product_id, num_times_added_to_cart FROM n
    UNION ALL SELECT 'purchases', product, product_id, num_times_purchased FROM n
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY metric ORDER BY value DESC, product ASC, product_id ASC) AS rn
    FROM m
)
SELECT metric, product, CAST(value AS BIGINT) AS value FROM ranked WHERE rn = 1
"""

ORDERED_CHECKOUT_FUNNEL_SQL = f"""
WITH te AS ({PAGE_EVENTS}),
s1 AS (
    SELECT visit_id, min(sequence_number) AS q FROM te
    WHERE event_name = 'Page View' AND product_id IS NOT NULL GROUP BY visit_id
),
s2 AS (
    SELECT te.visit_id, min(te.sequence_number) AS q FROM te JOIN s1 USING (visit_id)
    WHERE te.event_name = 'Add to Cart' AND te.sequence_number > s1.q GROUP BY te.visit_id
),
s3 AS (
    SELECT te.visit_id, min(te.sequence_number) AS q FROM te JOIN s2 USING (visit_id)
    WHERE te.event_name = 'Page View' AND te.page_id = 12 AND te.sequence_number > s2.q
    GROUP BY te.visit_id
),
s4 AS (
    SELECT te.visit_id, min(te.sequence_number) AS q FROM te JOIN s3 USING (visit_id)
    WHERE te.event_name = 'Purchase' AND te.sequence_number > s3.q GROUP BY te.visit_id
),
n AS (
    SELECT (SELECT count(*) FROM s1) AS n1, (SELECT count(*) FROM s2) AS n2,
           (SELECT count(*) FROM s3) AS n3, (SELECT count(*) FROM s4) AS n4
)
SELECT 1 AS stage, 'product_view' AS stage_name, CAST(n1 AS BIGINT) AS num_visits,
       CAST(NULL AS DOUBLE) AS pct_of_previous FROM n
UNION ALL SELECT 2, 'cart_add', n2, {pct_sql("n2", "n1", 2)} FROM n
UNION ALL SELECT 3, 'checkout', n3, {pct_sql("n3", "n2", 2)} FROM n
UNION ALL SELECT 4, 'purchase', n4, {pct_sql("n4", "n3", 2)} FROM n
"""

FUNNEL_DROP_OFF_SQL = f"""
WITH te AS ({PAGE_EVENTS}),
s1 AS (
    SELECT visit_id, product_category, min(sequence_number) AS q FROM te
    WHERE event_name = 'Page View' AND product_id IS NOT NULL AND product_category IS NOT NULL
    GROUP BY visit_id, product_category
),
s2 AS (
    SELECT s1.visit_id, s1.product_category, min(te.sequence_number) AS q
    FROM te JOIN s1 ON te.visit_id = s1.visit_id AND te.product_category = s1.product_category
    WHERE te.event_name = 'Add to Cart' AND te.product_id IS NOT NULL AND te.sequence_number > s1.q
    GROUP BY s1.visit_id, s1.product_category
),
s3 AS (
    SELECT s2.visit_id, s2.product_category, min(te.sequence_number) AS q
    FROM te JOIN s2 ON te.visit_id = s2.visit_id
    WHERE te.event_name = 'Page View' AND te.page_id = 12 AND te.sequence_number > s2.q
    GROUP BY s2.visit_id, s2.product_category
),
s4 AS (
    SELECT s3.visit_id, s3.product_category, min(te.sequence_number) AS q
    FROM te JOIN s3 ON te.visit_id = s3.visit_id
    WHERE te.event_name = 'Purchase' AND te.sequence_number > s3.q
    GROUP BY s3.visit_id, s3.product_category
),
n AS (
    SELECT c.product_category,
        (SELECT count(*) FROM s1 WHERE s1.product_category = c.product_category) AS n1,
        (SELECT count(*) FROM s2 WHERE s2.product_category = c.product_category) AS n2,
        (SELECT count(*) FROM s3 WHERE s3.product_category = c.product_category) AS n3,
        (SELECT count(*) FROM s4 WHERE s4.product_category = c.product_category) AS n4
    FROM (SELECT DISTINCT product_category FROM s1) c
)
SELECT product_category, 1 AS stage, 'product_view' AS stage_name,
       CAST(n1 AS BIGINT) AS num_visits, CAST(n1 - n2 AS BIGINT) AS left_after,
       {pct_sql("n1 - n2", "n1", 2)} AS drop_off_pct FROM n
UNION ALL SELECT product_category, 2, 'cart_add', n2, n2 - n3, {pct_sql("n2 - n3", "n2", 2)} FROM n
UNION ALL SELECT product_category, 3, 'checkout', n3, n3 - n4, {pct_sql("n3 - n4", "n3", 2)} FROM n
UNION ALL SELECT product_category, 4, 'purchase', n4, CAST(NULL AS BIGINT),
       CAST(NULL AS DOUBLE) FROM n
"""
