"""What customers do over time: who returns, what they buy together or leave behind, which channels
brought them, and which visits aren't customers at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.calendar import month_start
from shoptrail.functions.ratios import pct
from shoptrail.operators.events import ADD_TO_CART, PURCHASE, distinct_events
from shoptrail.operators.owners import with_latest_owner
from shoptrail.plans.attribution import journey_steps
from shoptrail.plans.campaign_table import VISIT_SUMMARY_SQL, visit_summary
from shoptrail.plans.runner import on_tables
from shoptrail.plans.sqltext import pct_sql
from shoptrail.session import checkpointed, saved_location
from shoptrail.sources import load_clickstream
from shoptrail.sources.sinks import save_tables
from shoptrail.sources.tables import EVENT_COLUMNS, Clickstream


def monthly_cohort_retention(cs: Clickstream) -> DataFrame:
    """Per month of users' first visit and per month since: users who came back and who bought."""
    active = (
        visit_summary(cs)
        .groupBy("user_id", month_start("visit_start_time").alias("month"))
        .agg(F.max("purchase_flag").alias("bought"))
    )
    own_months = Window.partitionBy("user_id")
    counts = (
        active.withColumn("cohort_month", F.min("month").over(own_months))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_users"), F.count_if(F.col("bought") == 1).alias("buyers"))
    )
    # At most one row per pair of months, so a window over all of them stays tiny.
    months = F.sequence("cohort_month", F.max("month").over(Window.partitionBy(F.lit(1))), F.expr("INTERVAL 1 MONTH"))
    grid = (
        counts.withColumn("months", months)
        .where("month = cohort_month")
        .select("cohort_month", F.col("active_users").alias("cohort_users"), F.explode("months").alias("month"))
    )
    filled = {c: F.coalesce(c, F.lit(0)) for c in ("active_users", "buyers")}
    return (
        grid.join(counts, ["cohort_month", "month"], "left")
        .withColumns(filled)
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "cohort_users",
            "active_users",
            "buyers",
            pct(F.col("active_users"), F.col("cohort_users"), 2).alias("retention_rate"),
        )
    )


def _known_events(cs: Clickstream) -> DataFrame:
    """Distinct events of a known type on a known page, with event_name and product_id."""
    return (
        distinct_events(cs.events)
        .join(cs.event_types.select("event_type", "event_name").distinct(), "event_type")
        .join(cs.pages.select("page_id", "product_id").distinct(), "page_id")
    )


def products_bought_together(cs: Clickstream) -> DataFrame:
    """Pairs of products added to the cart in the same purchasing visits, and their lift."""
    added = F.when(F.col("event_name") == ADD_TO_CART, F.col("product_id"))
    baskets = (
        _known_events(cs)
        .groupBy("visit_id")
        .agg(F.array_sort(F.collect_set(added)).alias("products"), F.bool_or(F.col("event_name") == PURCHASE).alias("bought"))
        .where(F.col("bought") & (F.size("products") > 0))
        .select("products")
    )
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(
        F.count(F.lit(1)).alias("baskets")
    )
    pairs = (
        baskets.select("products", F.explode("products").alias("product_a"))
        .select("product_a", F.explode("products").alias("product_b"))
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets_together"))
    )
    together = F.col("baskets_together")
    return (
        pairs.join(sold.toDF("product_a", "a"), "product_a")
        .join(sold.toDF("product_b", "b"), "product_b")
        .join(F.broadcast(baskets.agg(F.count(F.lit(1)).alias("total"))))  # one row
        .select(
            "product_a",
            "product_b",
            "baskets_together",
            (together / F.col("a")).alias("share_of_a"),
            (together / F.col("b")).alias("share_of_b"),
            (together / F.col("a") * (F.col("total") / F.col("b"))).alias("lift"),
        )
    )


def abandoned_cart_reminders(cs: Clickstream) -> DataFrame:
    """Per user, the products left in carts and not bought in a later visit."""
    is_add = (F.col("event_name") == ADD_TO_CART) & F.col("product_id").isNotNull()
    whole_visit = Window.partitionBy("visit_id")
    carts = (
        _known_events(cs)
        .groupBy("visit_id", "cookie_id", F.when(is_add, F.col("product_id")).alias("product_id"))
        .agg(
            F.min("event_time").alias("start"),
            F.bool_or(F.col("event_name") == PURCHASE).alias("bought"),
            F.count(F.lit(1)).alias("adds"),
            F.max("event_time").alias("last_add"),
        )
        .withColumns({"start": F.min("start").over(whole_visit), "bought": F.max("bought").over(whole_visit)})
        .where("product_id IS NOT NULL")
        .groupBy("visit_id", "cookie_id", "start", "bought")
        .agg(F.collect_list(F.struct("product_id", "adds", "last_add")).alias("cart"))
    )
    owned = checkpointed(
        with_latest_owner(carts, cs.users).select("user_id", "start", "bought", F.inline("cart"))
    )
    # Joined back instead of looked up in a window, so that the adds of one very active user can be split.
    purchases = owned.where("bought").groupBy("user_id", "product_id").agg(F.max("start").alias("last_bought"))
    return (
        owned.where(~F.col("bought"))
        .join(purchases, ["user_id", "product_id"], "left")
        .where(F.col("last_bought").isNull() | (F.col("last_bought") <= F.col("start")))
        .groupBy("user_id", "product_id")
        .agg(F.sum("adds").alias("times_added"), F.max("last_add").alias("last_added_at"))
    )


def automated_visits(cs: Clickstream, min_events: int = 30, max_gap_seconds: float = 5) -> DataFrame:
    """Visits of at least ``min_events`` events that are less than ``max_gap_seconds`` apart on
    average, as crawlers make them."""
    span = F.timestamp_diff("MICROSECOND", F.min("event_time"), F.max("event_time")) / 1e6
    return (
        distinct_events(cs.events)
        .groupBy("visit_id")
        .agg(F.count(F.lit(1)).alias("num_events"), span.alias("span"))
        .where(F.col("num_events") >= max(min_events, 2))
        .select("visit_id", "num_events", (F.col("span") / (F.col("num_events") - 1)).alias("mean_gap_seconds"))
        .where(F.col("mean_gap_seconds") < max_gap_seconds)
    )


def remove_automated_traffic(cs: Clickstream, root: str) -> DataFrame:
    """The automated visits. The distinct events of all others are saved under ``root`` as the table
    ``human_events``, which other analyses can read in place of the raw events."""
    automated = automated_visits(cs)
    human = distinct_events(cs.events).join(automated.select("visit_id"), "visit_id", "left_anti")
    save_tables({"human_events": human.select(*EVENT_COLUMNS)}, root)
    return automated


def channel_attribution(cs: Clickstream, sources: DataFrame) -> DataFrame:
    """Purchases per marketing channel: those of its own visits, and its shares of every journey
    that led to one. ``sources`` has visit_id and channel."""
    channel = F.lower(F.trim("channel"))
    known = sources.groupBy("visit_id").agg(F.max(F.when(channel != "", channel)).alias("channel"))
    steps = journey_steps(cs).select("user_id", "journey", "visit_id", "purchase_flag")
    lengths = (
        steps.groupBy("user_id", "journey")
        .agg(F.count(F.lit(1)).alias("visits"), F.max("purchase_flag").alias("bought"))
        .where("bought = 1")
        .drop("bought")
    )
    return (
        steps.join(lengths, ["user_id", "journey"], "left")
        .join(known, "visit_id", "left")
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("num_visits"),
            F.count_if(F.col("purchase_flag") == 1).alias("last_touch_purchases"),
            F.coalesce(F.sum(1 / F.col("visits")), F.lit(0.0)).alias("shared_purchases"),
        )
    )


monthly_cohort_retention_job = on_tables(monthly_cohort_retention)
products_bought_together_job = on_tables(products_bought_together)
abandoned_cart_reminders_job = on_tables(abandoned_cart_reminders)


def remove_automated_traffic_job(spark: SparkSession, path: str) -> DataFrame:
    """Automated visits of the tables under ``path``; the human events are saved for later jobs at
    ``saved_location(spark, "human_events", path)``."""
    return remove_automated_traffic(
        load_clickstream(spark, path), saved_location(spark, "human_events", path)
    )


def channel_attribution_job(spark: SparkSession, path: str) -> DataFrame:
    """Purchases per marketing channel of the tables under ``path``."""
    sources = spark.read.parquet(f"{path.rstrip('/')}/visit_sources.parquet")
    return channel_attribution(load_clickstream(spark, path), sources)


# --- The same results as plain SQL (DuckDB dialect) -----------------------------------------

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH a AS (
    SELECT user_id, date_trunc('month', visit_start_time) AS m, max(purchase_flag) AS bought
    FROM ({VISIT_SUMMARY_SQL}) s GROUP BY 1, 2
),
c AS (SELECT *, min(m) OVER (PARTITION BY user_id) AS cohort FROM a),
months AS (SELECT DISTINCT cohort, count(DISTINCT user_id) AS users FROM c GROUP BY cohort),
grid AS (
    SELECT cohort, users, unnest(generate_series(CAST(cohort AS TIMESTAMP),
        CAST((SELECT max(m) FROM a) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM months
)
SELECT CAST(g.cohort AS TIMESTAMP) AS cohort_month,
       CAST(date_diff('month', g.cohort, g.m) AS INTEGER) AS months_since, g.users AS cohort_users,
       count(c.user_id) AS active_users, count(*) FILTER (WHERE c.bought = 1) AS buyers,
       {pct_sql("count(c.user_id)", "g.users", 2)} AS retention_rate
FROM grid g LEFT JOIN c ON c.cohort = g.cohort AND c.m = g.m GROUP BY g.cohort, g.m, g.users
"""

_KNOWN_EVENTS_SQL = """
SELECT DISTINCT e.*, t.event_name, p.product_id FROM visit_events e
JOIN event_identifier t USING (event_type) JOIN page_hierarchy p ON p.page_id = e.page_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH e AS ({_KNOWN_EVENTS_SQL}),
b AS (
    SELECT DISTINCT visit_id, product_id FROM e
    WHERE event_name = 'Add to Cart' AND product_id IS NOT NULL
      AND visit_id IN (SELECT visit_id FROM e WHERE event_name = 'Purchase')
),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
    FROM b x JOIN b y ON x.visit_id = y.visit_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, together AS baskets_together, together / na.n AS share_of_a,
       together / nb.n AS share_of_b,
       together * (SELECT count(DISTINCT visit_id) FROM b) / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""

ABANDONED_CART_REMINDERS_SQL = f"""
WITH e AS ({_KNOWN_EVENTS_SQL}),
o AS (
    SELECT cookie_id, user_id FROM shop_users
    QUALIFY row_number() OVER (PARTITION BY cookie_id
        ORDER BY start_date DESC NULLS LAST, user_id DESC NULLS LAST) = 1
),
v AS (
    SELECT visit_id, min(event_time) AS start, bool_or(event_name = 'Purchase') AS bought
    FROM e GROUP BY 1
),
a AS (
    SELECT user_id, product_id, event_time, start, bought
    FROM e JOIN o USING (cookie_id) JOIN v USING (visit_id)
    WHERE event_name = 'Add to Cart' AND product_id IS NOT NULL
)
SELECT user_id, product_id, count(*) AS times_added, max(event_time) AS last_added_at FROM a
WHERE NOT bought AND NOT EXISTS (
    SELECT 1 FROM a b WHERE b.bought AND b.user_id = a.user_id AND b.product_id = a.product_id
                        AND b.start > a.start)
GROUP BY 1, 2
"""

AUTOMATED_VISITS_SQL = """
SELECT visit_id, count(*) AS num_events,
       date_diff('microsecond', min(event_time), max(event_time)) / 1e6 / (count(*) - 1)
           AS mean_gap_seconds
FROM (SELECT DISTINCT * FROM visit_events) e GROUP BY visit_id
HAVING count(*) >= 30
   AND date_diff('microsecond', min(event_time), max(event_time)) / 1e6 / (count(*) - 1) < 5
"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH c AS (
    SELECT visit_id, max(nullif(lower(trim(channel)), '')) AS channel FROM visit_sources GROUP BY 1
),
s AS (
    SELECT *, coalesce(sum(purchase_flag) OVER (PARTITION BY user_id
        ORDER BY visit_start_time, visit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS j
    FROM ({VISIT_SUMMARY_SQL}) v
),
w AS (
    SELECT visit_id, purchase_flag, max(purchase_flag) OVER (PARTITION BY user_id, j)
        / count(*) OVER (PARTITION BY user_id, j) AS share FROM s
)
SELECT channel, count(*) AS num_visits,
       count(*) FILTER (WHERE purchase_flag = 1) AS last_touch_purchases,
       CAST(sum(share) AS DOUBLE) AS shared_purchases
FROM w LEFT JOIN c USING (visit_id) GROUP BY channel
"""
