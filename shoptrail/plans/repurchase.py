"""How long users take to buy again, counting those who haven't yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.plans.campaign_table import VISIT_SUMMARY_SQL, visit_summary
from shoptrail.plans.runner import on_tables
from shoptrail.session import checkpointed
from shoptrail.sources.tables import Clickstream


def repeat_purchase_curve(cs: Clickstream, summary: DataFrame | None = None) -> DataFrame:
    """Per campaign of the first purchase and days since it: users still followed, those of them who
    bought again on that day, and the share expected to be still waiting after it.

    This is a survival curve: a user without a second purchase is followed until the last visit in the
    data and then leaves the count without having bought. Only each user's first two purchases are ever
    brought together, so very active users need no more room than others.
    """
    visits = checkpointed(
        (summary if summary is not None else visit_summary(cs)).select(
            "user_id", "visit_id", "visit_start_time", "purchase_flag", "campaign_name"
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("visit_start_time", "visit_id")
    purchases = visits.where("purchase_flag = 1").withColumn("nth", F.row_number().over(in_order))
    second = F.col("nth") == 2
    users = (
        purchases.where("nth <= 2")
        .groupBy("user_id")
        .agg(
            F.min("visit_start_time").alias("first_time"),
            F.max(F.when(second, F.col("visit_start_time"))).alias("second_time"),
            F.max(F.when(~second, F.col("campaign_name"))).alias("campaign_name"),
        )
        .join(F.broadcast(visits.agg(F.max("visit_start_time").alias("last_time"))))  # one row
    )
    until = F.coalesce("second_time", "last_time")
    per_day = (
        users.groupBy("campaign_name", F.timestamp_diff("DAY", F.col("first_time"), until).cast("int").alias("days"))
        .agg(F.count(F.lit(1)).alias("users"), F.count("second_time").alias("repurchased"))
    )
    # At most one row per campaign and day from here on.
    later = Window.partitionBy("campaign_name").orderBy(F.desc("days"))
    earlier = Window.partitionBy("campaign_name").orderBy("days")
    waiting = F.product(1 - F.col("repurchased") / F.col("at_risk")).over(earlier)
    return (
        per_day.withColumn("at_risk", F.sum("users").over(later))
        .where("repurchased > 0")
        .withColumn("share_waiting", waiting)
        .select("campaign_name", "days", "at_risk", "repurchased", "share_waiting")
    )


repeat_purchase_curve_job = on_tables(repeat_purchase_curve)


# --- The same result as plain SQL (DuckDB dialect) ------------------------------------------

REPEAT_PURCHASE_CURVE_SQL = f"""
WITH v AS ({VISIT_SUMMARY_SQL}),
p AS (
    SELECT *, lead(visit_start_time) OVER w AS again, row_number() OVER w AS nth
    FROM v WHERE purchase_flag = 1 WINDOW w AS (PARTITION BY user_id ORDER BY visit_start_time, visit_id)
),
u AS (
    SELECT campaign_name, again IS NOT NULL AS bought, date_diff('microsecond', visit_start_time,
        coalesce(again, (SELECT max(visit_start_time) FROM v))) // 86400000000 AS days
    FROM p WHERE nth = 1
),
d AS (
    SELECT campaign_name, days, count(*) FILTER (WHERE bought) AS repurchased,
           sum(count(*)) OVER (PARTITION BY campaign_name ORDER BY days DESC) AS at_risk
    FROM u GROUP BY 1, 2
),
e AS (SELECT * FROM d WHERE repurchased > 0)
SELECT a.campaign_name, CAST(a.days AS INTEGER) AS days, CAST(any_value(a.at_risk) AS BIGINT) AS at_risk,
       any_value(a.repurchased) AS repurchased, product(1 - b.repurchased / b.at_risk) AS share_waiting
FROM e a JOIN e b ON a.campaign_name IS NOT DISTINCT FROM b.campaign_name AND b.days <= a.days
GROUP BY a.campaign_name, a.days
"""
