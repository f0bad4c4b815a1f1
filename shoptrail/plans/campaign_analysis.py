"""Campaign analyses over the one-row-per-visit summary.

These answer the campaign questions: who saw ads during each campaign and how they behaved,
whether clicking an ad goes with more purchases, the uplift in purchase rate, how campaigns
compare, and how often a campaign brings a buyer back. "Items purchased" is the cart adds of
purchasing visits. The figures are descriptive, not causal.

All of them are small aggregates over :func:`~shoptrail.plans.campaign_table.visit_summary`;
figures that compare groups (a share of all purchases, a ratio to the unexposed total) come from
one conditional aggregate turned into rows with ``inline``, so no join or window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.ratios import (
    pct,
    pct_units,
    rounded_quotient,
    signed_rounded_quotient,
    units_to_double,
)
from shoptrail.operators.campaigns import strictly_containing, with_day_campaigns
from shoptrail.operators.events import ADD_TO_CART, PURCHASE, distinct_events, page_events
from shoptrail.plans.campaign_table import PURCHASE_CODE, VISIT_SUMMARY_SQL, visit_summary
from shoptrail.plans.runner import on_tables
from shoptrail.plans.sqltext import PAGE_EVENTS, pct_sql, pct_units_sql, rounded_quotient_sql
from shoptrail.sources.tables import Clickstream, load_clickstream


def _visits(cs: Clickstream, summary: DataFrame | None) -> DataFrame:
    return summary if summary is not None else visit_summary(cs)


def _bought() -> Column:
    return F.col("purchase_flag") == 1


def _items_bought() -> Column:
    return F.when(_bought(), F.col("cart_adds")).otherwise(0)


def items_purchased_by_exposure(cs: Clickstream, summary: DataFrame | None = None) -> DataFrame:
    """Purchasing visits with and without an ad impression: visits, items bought, items per
    visit, and each group's item total as a ratio of the unexposed total (2 decimals)."""
    buying = _visits(cs, summary).where(_bought())
    seen = F.col("impression") > 0
    totals = buying.agg(
        F.count_if(seen).alias("p1"),
        F.sum(F.when(seen, F.col("cart_adds")).otherwise(0)).alias("i1"),
        F.count_if(~seen).alias("p0"),
        F.sum(F.when(~seen, F.col("cart_adds")).otherwise(0)).alias("i0"),
    )

    def row(flag: bool, p: str, i: str) -> Column:
        return F.struct(
            F.lit(flag).alias("exposed"),
            F.col(p).alias("purchases"),
            F.col(i).alias("items_purchased"),
            units_to_double(rounded_quotient(F.col(i), F.col(p), 2), 2).alias(
                "avg_items_purchased"
            ),
            units_to_double(rounded_quotient(F.col(i), F.col("i0"), 2), 2).alias(
                "ratio_to_unexposed"
            ),
        )

    rows = totals.select(F.inline(F.array(row(True, "p1", "i1"), row(False, "p0", "i0"))))
    return rows.where(F.col("purchases") > 0)


def campaign_user_exposure(cs: Clickstream, summary: DataFrame | None = None) -> DataFrame:
    """Per campaign, users who saw an impression during it against active users who saw none:
    users, visits, page views, cart adds, purchases, items bought and purchase rate."""
    visits = _visits(cs, summary).where(F.col("campaign_name").isNotNull())
    per_user = visits.groupBy("campaign_name", "user_id").agg(
        F.bool_or(F.col("impression") > 0).alias("exposed"),
        F.count("*").alias("num_visits"),
        F.sum("page_views").alias("page_views"),
        F.sum("cart_adds").alias("cart_adds"),
        F.count_if(_bought()).alias("purchases"),
        F.sum(_items_bought()).alias("items_purchased"),
    )
    groups = per_user.groupBy("campaign_name", "exposed").agg(
        F.count("*").alias("num_users"),
        F.sum("num_visits").alias("num_visits"),
        F.sum("page_views").alias("page_views"),
        F.sum("cart_adds").alias("cart_adds"),
        F.sum("purchases").alias("purchases"),
        F.sum("items_purchased").alias("items_purchased"),
    )
    return groups.withColumn(
        "purchase_rate", pct(F.col("purchases"), F.col("num_visits"), 2)
    )


SEGMENTS = ["clicked", "impression_only", "no_ad"]


def ad_segment(click: Column, impression: Column) -> Column:
    """``clicked`` if the visit clicked an ad, else ``impression_only`` if it saw one, else
    ``no_ad``."""
    return (
        F.when(click > 0, "clicked").when(impression > 0, "impression_only").otherwise("no_ad")
    )


def _segment_totals(visits: DataFrame) -> DataFrame:
    seg = ad_segment(F.col("click"), F.col("impression"))
    aggs = []
    for name in SEGMENTS:
        inside = seg == name
        aggs += [
            F.count_if(inside).alias(f"{name}_visits"),
            F.count_if(inside & _bought()).alias(f"{name}_purchases"),
            F.sum(F.when(inside, _items_bought()).otherwise(0)).alias(f"{name}_items"),
        ]
    return visits.agg(*aggs)


def ad_segment_conversion(cs: Clickstream, summary: DataFrame | None = None) -> DataFrame:
    """Per ad segment: visits, purchasing visits, purchase rate, share of all purchases and
    items bought per purchasing visit."""
    totals = _segment_totals(_visits(cs, summary))
    all_purchases = sum(F.col(f"{s}_purchases") for s in SEGMENTS)
    rows = [
        F.struct(
            F.lit(s).alias("segment"),
            F.col(f"{s}_visits").alias("num_visits"),
            F.col(f"{s}_purchases").alias("purchases"),
            pct(F.col(f"{s}_purchases"), F.col(f"{s}_visits"), 2).alias("purchase_rate"),
            pct(F.col(f"{s}_purchases"), all_purchases, 2).alias("share_of_purchases"),
            units_to_double(
                rounded_quotient(F.col(f"{s}_items"), F.col(f"{s}_purchases"), 2), 2
            ).alias("avg_items_purchased"),
        )
        for s in SEGMENTS
    ]
    return totals.select(F.inline(F.array(*rows))).where(F.col("num_visits") > 0)


UPLIFT_PAIRS = [
    ("clicked", "no_ad"),
    ("impression_only", "no_ad"),
    ("any_ad", "no_ad"),
    ("clicked", "impression_only"),
]


def purchase_rate_uplift(cs: Clickstream, summary: DataFrame | None = None) -> DataFrame:
    """Purchase-rate uplift of clicking, impression-only and any-ad visits over visits without
    ads, and of clicking over impression-only: both rates (2 decimals), the gap in points and
    the relative uplift in percent (magnitude rounded, sign kept)."""
    totals = _segment_totals(_visits(cs, summary))
    visits = {s: F.col(f"{s}_visits") for s in SEGMENTS}
    bought = {s: F.col(f"{s}_purchases") for s in SEGMENTS}
    visits["any_ad"] = visits["clicked"] + visits["impression_only"]
    bought["any_ad"] = bought["clicked"] + bought["impression_only"]
    rate = {s: pct_units(bought[s], visits[s], 2) for s in visits}
    rows = []
    for treatment, control in UPLIFT_PAIRS:
        gap = rate[treatment] - rate[control]
        rows.append(
            F.struct(
                F.lit(treatment).alias("treatment"),
                F.lit(control).alias("control"),
                units_to_double(rate[treatment], 2).alias("treatment_rate"),
                units_to_double(rate[control], 2).alias("control_rate"),
                units_to_double(F.when(rate[control] != 0, gap), 2).alias("uplift_points"),
                units_to_double(
                    signed_rounded_quotient(gap, rate[control], 2, scale=100), 2
                ).alias("uplift_percent"),
            )
        )
    return totals.select(F.inline(F.array(*rows)))


def campaign_scorecard(cs: Clickstream, summary: DataFrame | None = None) -> DataFrame:
    """Per campaign: visits, impressions, clicks, purchasing visits, conversion rate and items
    bought."""
    visits = _visits(cs, summary).where(F.col("campaign_name").isNotNull())
    card = visits.groupBy("campaign_name").agg(
        F.count("*").alias("num_visits"),
        F.sum("impression").alias("impressions"),
        F.sum("click").alias("clicks"),
        F.count_if(_bought()).alias("conversions"),
        F.sum(_items_bought()).alias("items_purchased"),
    )
    return card.select(
        "campaign_name",
        "num_visits",
        "impressions",
        "clicks",
        "conversions",
        pct(F.col("conversions"), F.col("num_visits"), 2).alias("conversion_rate"),
        "items_purchased",
    )


def campaign_repeat_purchases(cs: Clickstream, summary: DataFrame | None = None) -> DataFrame:
    """Per campaign: buyers, buyers with two or more purchasing visits in it, purchases beyond
    each buyer's first, and the share of repeat buyers."""
    buying = _visits(cs, summary).where(F.col("campaign_name").isNotNull() & _bought())
    per_user = buying.groupBy("campaign_name", "user_id").agg(F.count("*").alias("k"))
    per_campaign = per_user.groupBy("campaign_name").agg(
        F.count("*").alias("buyers"),
        F.count_if(F.col("k") >= 2).alias("repeat_buyers"),
        F.sum(F.col("k") - 1).alias("repeat_purchases"),
    )
    return per_campaign.withColumn(
        "repeat_buyer_rate", pct(F.col("repeat_buyers"), F.col("buyers"), 2)
    )


def campaign_daily_metrics(cs: Clickstream, summary: DataFrame | None = None) -> DataFrame:
    """Per campaign and visit start date: visits, impressions, clicks and purchasing visits."""
    visits = _visits(cs, summary).where(F.col("campaign_name").isNotNull())
    return visits.groupBy(
        "campaign_name", F.to_date("visit_start_time").alias("visit_date")
    ).agg(
        F.count("*").alias("num_visits"),
        F.sum("impression").alias("impressions"),
        F.sum("click").alias("clicks"),
        F.count_if(_bought()).alias("purchases"),
    )


NO_CAMPAIGN = "(no campaign)"


def purchase_timing(cs: Clickstream) -> DataFrame:
    """Per visit with a purchase: its first event time, the time of its first purchase (lowest
    sequence number) and the number of events before that purchase. The window and the
    aggregate both run on the visit partitioning of the deduplicated events."""
    events = distinct_events(cs.events, ["event_type", "event_time"])
    first_buy = F.min(F.when(F.col("event_type") == PURCHASE_CODE, F.col("sequence_number")))
    marked = events.withColumn("_buy_seq", first_buy.over(Window.partitionBy("visit_id")))
    seq, buy_seq = F.col("sequence_number"), F.col("_buy_seq")
    return (
        marked.where(buy_seq.isNotNull())
        .groupBy("visit_id")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max(F.when(seq == buy_seq, F.col("event_time"))).alias("purchase_time"),
            F.count_if(seq < buy_seq).alias("events_before"),
        )
    )


def time_to_purchase(cs: Clickstream, summary: DataFrame | None = None) -> DataFrame:
    """Per campaign running at the visit's start (``(no campaign)`` outside campaigns): the
    purchasing visits, the mean and longest minutes from the visit's first event to its first
    purchase, and the mean number of events before that purchase."""
    visits = _visits(cs, summary).select(
        "visit_id", F.coalesce("campaign_name", F.lit(NO_CAMPAIGN)).alias("campaign_name")
    )
    timed = visits.join(purchase_timing(cs), "visit_id", "inner")
    minutes = F.timestamp_diff("MICROSECOND", "start_time", "purchase_time") / 60_000_000.0
    return timed.groupBy("campaign_name").agg(
        F.count("*").alias("purchasing_visits"),
        F.avg(minutes).alias("avg_minutes_to_purchase"),
        F.max(minutes).alias("max_minutes_to_purchase"),
        F.avg(F.col("events_before").cast("double")).alias("avg_events_before_purchase"),
    )


def campaign_product_lift(cs: Clickstream, promotions: DataFrame) -> DataFrame:
    """Per campaign and product it promoted, whether the product had a larger share of all items
    bought during the campaign than outside it. ``promotions`` has campaign_id and product_id.

    Items are cart adds of purchasing visits. They are counted per product and set of campaigns
    running at that moment, so everything after that first aggregate works on a small table.
    """
    events = page_events(cs, ["visit_id", "sequence_number", "event_time"], ["product_id"])
    bought = F.bool_or(F.col("event_name") == PURCHASE).over(Window.partitionBy("visit_id"))
    items = events.withColumn("bought", bought).where(
        F.col("bought") & (F.col("event_name") == ADD_TO_CART) & F.col("product_id").isNotNull()
    )
    running = F.transform(strictly_containing("event_time"), lambda c: c["campaign_id"])
    counts = (
        with_day_campaigns(items, "event_time", cs.campaigns)
        .groupBy("product_id", running.alias("running"))
        .agg(F.count("*").alias("items"))
    )
    during = counts.select("product_id", "items", F.explode("running").alias("campaign_id"))
    inside = during.groupBy("campaign_id", "product_id").agg(F.sum("items").alias("items_inside"))
    all_inside = during.groupBy("campaign_id").agg(F.sum("items").alias("all_inside"))
    of_product = counts.groupBy("product_id").agg(F.sum("items").alias("of_product"))
    everything = counts.agg(F.coalesce(F.sum("items"), F.lit(0)).alias("everything"))  # one row

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    outside = count("of_product") - count("items_inside")
    all_outside = F.col("everything") - count("all_inside")
    return (
        promotions.select("campaign_id", "product_id")
        .distinct()
        .join(cs.pages.select("product_id"), "product_id", "left_semi")
        .join(cs.campaigns.select("campaign_id", "campaign_name"), "campaign_id")
        .join(inside, ["campaign_id", "product_id"], "left")
        .join(all_inside, "campaign_id", "left")
        .join(of_product, "product_id", "left")
        .join(F.broadcast(everything))
        .select(
            "campaign_id",
            "product_id",
            "campaign_name",
            count("items_inside").alias("items_inside"),
            outside.alias("items_outside"),
            F.try_divide(count("items_inside"), count("all_inside")).alias("share_inside"),
            F.try_divide(outside, all_outside).alias("share_outside"),
        )
        .withColumn("lift", F.try_divide("share_inside", "share_outside"))
    )


def campaign_product_lift_job(spark: SparkSession, path: str) -> DataFrame:
    """Lift of the promoted products of the tables under ``path``."""
    promotions = spark.read.parquet(f"{path.rstrip('/')}/campaign_products.parquet")
    return campaign_product_lift(load_clickstream(spark, path), promotions)


items_purchased_by_exposure_job = on_tables(items_purchased_by_exposure)
time_to_purchase_job = on_tables(time_to_purchase)
campaign_user_exposure_job = on_tables(campaign_user_exposure)
ad_segment_conversion_job = on_tables(ad_segment_conversion)
purchase_rate_uplift_job = on_tables(purchase_rate_uplift)
campaign_scorecard_job = on_tables(campaign_scorecard)
campaign_repeat_purchases_job = on_tables(campaign_repeat_purchases)
campaign_daily_metrics_job = on_tables(campaign_daily_metrics)


# --- The same results as plain SQL over the five tables (DuckDB dialect) -------------------

_VS = f"({VISIT_SUMMARY_SQL}) vs"

ITEMS_PURCHASED_BY_EXPOSURE_SQL = f"""
WITH g AS (
    SELECT impression > 0 AS exposed, CAST(count(*) AS BIGINT) AS purchases,
           CAST(sum(cart_adds) AS BIGINT) AS items_purchased
    FROM {_VS} WHERE purchase_flag = 1 GROUP BY 1
),
base AS (SELECT coalesce(max(items_purchased) FILTER (WHERE NOT exposed), 0) AS i0 FROM g)
SELECT exposed, purchases, items_purchased,
       {rounded_quotient_sql("items_purchased", "purchases", 2)} AS avg_items_purchased,
       {rounded_quotient_sql("items_purchased", "base.i0", 2)} AS ratio_to_unexposed
FROM g, base
"""

CAMPAIGN_USER_EXPOSURE_SQL = f"""
WITH per_user AS (
    SELECT campaign_name, user_id, bool_or(impression > 0) AS exposed,
           count(*) AS num_visits, sum(page_views) AS page_views, sum(cart_adds) AS cart_adds,
           count(*) FILTER (WHERE purchase_flag = 1) AS purchases,
           sum(CASE WHEN purchase_flag = 1 THEN cart_adds ELSE 0 END) AS items_purchased
    FROM {_VS} WHERE campaign_name IS NOT NULL GROUP BY campaign_name, user_id
)
SELECT campaign_name, exposed, CAST(count(*) AS BIGINT) AS num_users,
       CAST(sum(num_visits) AS BIGINT) AS num_visits,
       CAST(sum(page_views) AS BIGINT) AS page_views,
       CAST(sum(cart_adds) AS BIGINT) AS cart_adds,
       CAST(sum(purchases) AS BIGINT) AS purchases,
       CAST(sum(items_purchased) AS BIGINT) AS items_purchased,
       {pct_sql("sum(purchases)", "sum(num_visits)", 2)} AS purchase_rate
FROM per_user GROUP BY campaign_name, exposed
"""

_SEGMENTED_SQL = f"""
    SELECT *, CASE WHEN click > 0 THEN 'clicked' WHEN impression > 0 THEN 'impression_only'
                   ELSE 'no_ad' END AS segment
    FROM {_VS}
"""

AD_SEGMENT_CONVERSION_SQL = f"""
WITH s AS (
    SELECT segment, CAST(count(*) AS BIGINT) AS num_visits,
           CAST(count(*) FILTER (WHERE purchase_flag = 1) AS BIGINT) AS purchases,
           sum(CASE WHEN purchase_flag = 1 THEN cart_adds ELSE 0 END) AS items
    FROM ({_SEGMENTED_SQL}) x GROUP BY segment
),
t AS (SELECT sum(purchases) AS all_purchases FROM s)
SELECT segment, num_visits, purchases,
       {pct_sql("purchases", "num_visits", 2)} AS purchase_rate,
       {pct_sql("purchases", "t.all_purchases", 2)} AS share_of_purchases,
       {rounded_quotient_sql("items", "purchases", 2)} AS avg_items_purchased
FROM s, t
"""

PURCHASE_RATE_UPLIFT_SQL = f"""
WITH s AS (
    SELECT segment, count(*) AS v, count(*) FILTER (WHERE purchase_flag = 1) AS p
    FROM ({_SEGMENTED_SQL}) x GROUP BY segment
),
all_segments AS (
    SELECT x.segment, coalesce(s.v, 0) AS v, coalesce(s.p, 0) AS p
    FROM (VALUES ('clicked'), ('impression_only'), ('no_ad')) x(segment)
    LEFT JOIN s ON s.segment = x.segment
    UNION ALL
    SELECT 'any_ad', coalesce(sum(v), 0), coalesce(sum(p), 0) FROM s WHERE segment <> 'no_ad'
),
rates AS (SELECT segment, {pct_units_sql("p", "v", 2)} AS r FROM all_segments),
pairs AS (
    SELECT * FROM (VALUES ('clicked', 'no_ad'), ('impression_only', 'no_ad'),
                          ('any_ad', 'no_ad'), ('clicked', 'impression_only')) p(treatment, control)
),
joined AS (
    SELECT p.treatment, p.control, t.r AS tr, c.r AS cr
    FROM pairs p JOIN rates t ON t.segment = p.treatment JOIN rates c ON c.segment = p.control
)
SELECT treatment, control,
       CAST(tr AS DOUBLE) / 100 AS treatment_rate,
       CAST(cr AS DOUBLE) / 100 AS control_rate,
       CASE WHEN cr > 0 THEN CAST(tr - cr AS DOUBLE) / 100 END AS uplift_points,
       CASE WHEN cr > 0 THEN sign(tr - cr) * CAST(({pct_units_sql("abs(tr - cr)", "cr", 2)})
           AS DOUBLE) / 100 END AS uplift_percent
FROM joined
"""

CAMPAIGN_SCORECARD_SQL = f"""
SELECT campaign_name, CAST(count(*) AS BIGINT) AS num_visits,
       CAST(sum(impression) AS BIGINT) AS impressions,
       CAST(sum(click) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE purchase_flag = 1) AS BIGINT) AS conversions,
       {pct_sql("count(*) FILTER (WHERE purchase_flag = 1)", "count(*)", 2)}
           AS conversion_rate,
       CAST(sum(CASE WHEN purchase_flag = 1 THEN cart_adds ELSE 0 END) AS BIGINT)
           AS items_purchased
FROM {_VS} WHERE campaign_name IS NOT NULL GROUP BY campaign_name
"""

CAMPAIGN_REPEAT_PURCHASES_SQL = f"""
WITH k AS (
    SELECT campaign_name, user_id, count(*) AS k FROM {_VS}
    WHERE campaign_name IS NOT NULL AND purchase_flag = 1 GROUP BY campaign_name, user_id
)
SELECT campaign_name, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE k >= 2) AS BIGINT) AS repeat_buyers,
       CAST(sum(k - 1) AS BIGINT) AS repeat_purchases,
       {pct_sql("count(*) FILTER (WHERE k >= 2)", "count(*)", 2)} AS repeat_buyer_rate
FROM k GROUP BY campaign_name
"""

CAMPAIGN_DAILY_METRICS_SQL = f"""
SELECT campaign_name, CAST(visit_start_time AS DATE) AS visit_date,
       CAST(count(*) AS BIGINT) AS num_visits,
       CAST(sum(impression) AS BIGINT) AS impressions,
       CAST(sum(click) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE purchase_flag = 1) AS BIGINT) AS purchases
FROM {_VS} WHERE campaign_name IS NOT NULL GROUP BY 1, 2
"""

TIME_TO_PURCHASE_SQL = f"""
WITH ev AS (SELECT DISTINCT * FROM visit_events),
b AS (
    SELECT visit_id, min(sequence_number) FILTER (WHERE event_type = 3) AS buy_seq
    FROM ev GROUP BY visit_id
),
t AS (
    SELECT ev.visit_id, min(ev.event_time) AS start_time,
           max(CASE WHEN ev.sequence_number = b.buy_seq THEN ev.event_time END) AS purchase_time,
           count(*) FILTER (WHERE ev.sequence_number < b.buy_seq) AS events_before
    FROM ev JOIN b ON ev.visit_id = b.visit_id
    WHERE b.buy_seq IS NOT NULL GROUP BY ev.visit_id
),
m AS (
    SELECT coalesce(vs.campaign_name, '{NO_CAMPAIGN}') AS campaign_name,
           CAST(epoch_us(t.purchase_time) - epoch_us(t.start_time) AS DOUBLE) / 60000000.0
               AS minutes,
           CAST(t.events_before AS DOUBLE) AS events_before
    FROM {_VS} JOIN t ON vs.visit_id = t.visit_id
)
SELECT campaign_name, CAST(count(*) AS BIGINT) AS purchasing_visits,
       avg(minutes) AS avg_minutes_to_purchase, max(minutes) AS max_minutes_to_purchase,
       avg(events_before) AS avg_events_before_purchase
FROM m GROUP BY campaign_name
"""

CAMPAIGN_PRODUCT_LIFT_SQL = f"""
WITH te AS ({PAGE_EVENTS}),
items AS (
    SELECT product_id, event_time FROM te
    WHERE event_name = 'Add to Cart' AND product_id IS NOT NULL
      AND visit_id IN (SELECT visit_id FROM te WHERE event_name = 'Purchase')
),
promoted AS (
    SELECT DISTINCT campaign_id, product_id, campaign_name, start_date, end_date
    FROM campaign_products JOIN campaign_identifier USING (campaign_id)
    WHERE product_id IN (SELECT product_id FROM page_hierarchy WHERE product_id IS NOT NULL)
),
counted AS (
    SELECT p.campaign_id, p.product_id, p.campaign_name,
        count(*) FILTER (WHERE inside AND i.product_id = p.product_id) AS items_inside,
        count(*) FILTER (WHERE NOT inside AND i.product_id = p.product_id) AS items_outside,
        count(*) FILTER (WHERE inside) AS all_inside,
        count(*) FILTER (WHERE NOT inside) AS all_outside
    FROM promoted p LEFT JOIN LATERAL (
        SELECT product_id, event_time > p.start_date AND event_time < p.end_date AS inside FROM items
    ) i ON true
    GROUP BY 1, 2, 3
),
shares AS (
    SELECT campaign_id, product_id, campaign_name, items_inside, items_outside,
        items_inside / nullif(all_inside, 0) AS share_inside,
        items_outside / nullif(all_outside, 0) AS share_outside
    FROM counted
)
SELECT *, share_inside / nullif(share_outside, 0) AS lift FROM shares
"""
