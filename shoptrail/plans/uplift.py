"""How sure, and how fair, the purchase-rate gaps between visits with and without ads are.

:func:`purchase_rate_uplift_interval` says how far chance could have moved each gap. Visits of one user
resemble each other, so users are the independent draws: visits are summed up per user, and the gap's
variance comes from exact sums of squares and products of those totals, in one pass.

:func:`uplift_comparable_visits` corrects for who gets to see ads. Visits are counted per combination of
traits, of which there are few however many visits there are. A logistic regression over those counts
estimates each combination's chance of exposure, and visits without an ad are weighted by the odds of it.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.plans.campaign_analysis import SEGMENTS, UPLIFT_PAIRS, ad_segment
from shoptrail.plans.campaign_table import VISIT_SUMMARY_SQL, visit_summary
from shoptrail.plans.runner import on_tables
from shoptrail.session import checkpointed
from shoptrail.sources import load_clickstream
from shoptrail.sources.tables import Clickstream

# Standard errors on either side of the gap for an interval that holds the true one in 95% of cases.
INTERVAL = 1.96

TRAITS = ["campaign_name", "channel", "device", "weekday", "hour", "came_before", "bought_before"]


def purchase_rate_uplift_interval(cs: Clickstream, summary: DataFrame | None = None) -> DataFrame:
    """The gap in purchase rate between ad segments in percentage points, with its 95% interval.

    One row per pair of segments; all figures are NULL if one of them has no visits.
    """
    visits = summary if summary is not None else visit_summary(cs)
    segment = ad_segment(F.col("click"), F.col("impression"))
    bought = F.col("purchase_flag") == 1
    per_user = visits.groupBy("user_id").agg(
        *(F.count_if(segment == s).cast("decimal(19,0)").alias(f"{s}_visits") for s in SEGMENTS),
        *(F.count_if((segment == s) & bought).cast("decimal(19,0)").alias(f"{s}_purchases") for s in SEGMENTS),
    )
    names = per_user.columns[1:]
    squares = [*combinations_with_replacement(names, 2)]
    # Sums of whole numbers don't depend on the order of rows, so neither does the result.
    totals = per_user.agg(
        *(F.sum(n).cast("double").alias(n) for n in names),
        *(F.sum(F.col(a) * F.col(b)).cast("double").alias(f"{a}*{b}") for a, b in squares),
    )
    parts = {s: [s] for s in SEGMENTS} | {"any_ad": ["clicked", "impression_only"]}

    def total(segment: str, what: str) -> Column:
        return sum((F.col(f"{s}_{what}") for s in parts[segment]), F.lit(0.0))

    def share(segment: str, sign: int) -> dict[str, Column]:
        """What each of a user's figures adds to the deviation of the segment's rate."""
        n = F.nullif(total(segment, "visits"), F.lit(0.0))
        rate = total(segment, "purchases") / n
        return {f"{s}_visits": -sign * 100 * rate / n for s in parts[segment]} | {
            f"{s}_purchases": sign * 100 / n for s in parts[segment]
        }

    rows = []
    for treatment, control in UPLIFT_PAIRS:
        weights = share(treatment, 1) | share(control, -1)
        variance = sum(
            (weights[a] * weights[b] * F.col(f"`{a}*{b}`") * (1 if a == b else 2)
             for a, b in squares if a in weights and b in weights),
            F.lit(0.0),
        )
        gap = 100 * total(treatment, "purchases") / F.nullif(total(treatment, "visits"), F.lit(0.0)) - 100 * total(
            control, "purchases"
        ) / F.nullif(total(control, "visits"), F.lit(0.0))
        reach = INTERVAL * F.sqrt(F.greatest(variance, F.lit(0.0)) + 0 * gap)
        rows.append(
            F.struct(
                F.lit(treatment).alias("treatment"),
                F.lit(control).alias("control"),
                gap.alias("gap_points"),
                (gap - reach).alias("low"),
                (gap + reach).alias("high"),
            )
        )
    return totals.select(F.inline(F.array(*rows)))


def visit_traits(cs: Clickstream, sources: DataFrame) -> DataFrame:
    """exposed, purchase_flag and :data:`TRAITS` of every visit: what may go with seeing an ad.

    ``sources`` has visit_id, channel and device. Whether a user came or bought before follows from the
    first time they did, so no user's visits have to be sorted.
    """
    visits = checkpointed(
        visit_summary(cs).select(
            "visit_id", "user_id", "visit_start_time", "purchase_flag", "campaign_name",
            (F.col("impression") > 0).alias("exposed"),
        )
    )
    channel = F.lower(F.trim("channel"))
    known = sources.groupBy("visit_id").agg(
        F.max(F.when(channel != "", channel)).alias("channel"), F.max("device").alias("device")
    )
    start = F.col("visit_start_time")
    firsts = visits.groupBy("user_id").agg(
        F.min(start).alias("first_visit"), F.min(F.when(F.col("purchase_flag") == 1, start)).alias("first_purchase")
    )
    return (
        visits.join(known, "visit_id", "left")
        .join(firsts, "user_id")
        .select(
            "exposed",
            "purchase_flag",
            "campaign_name",
            "channel",
            "device",
            F.weekday(start).alias("weekday"),
            F.hour(start).alias("hour"),
            (start > F.col("first_visit")).alias("came_before"),
            F.coalesce(start > F.col("first_purchase"), F.lit(False)).alias("bought_before"),
        )
    )


def exposure_chances(counts: DataFrame) -> DataFrame:
    """``counts`` (exposed, visits and :data:`TRAITS`) with the estimated ``chance`` of exposure.

    Each value of a trait changes the odds by a factor of its own; NULL is a value.
    """
    texts = {t: F.coalesce(F.concat(F.lit("="), F.col(t).cast("string")), F.lit("null")) for t in TRAITS}
    labelled = counts.withColumns({f"{t}_text": c for t, c in texts.items()}).withColumn(
        "label", F.col("exposed").cast("double")
    )
    names = {end: [f"{t}_{end}" for t in TRAITS] for end in ("text", "index", "flags")}
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=names["text"], outputCols=names["index"]),
            # The last value of a trait needs no flag; a single value still gets one.
            OneHotEncoder(inputCols=names["index"], outputCols=names["flags"], dropLast=False),
            VectorAssembler(inputCols=names["flags"], outputCol="features"),
            LogisticRegression(weightCol="visits", regParam=1e-6, maxIter=200, tol=1e-7),
        ]
    ).fit(labelled)
    chance = vector_to_array("probability")[1]
    return model.transform(labelled).select(*counts.columns, chance.alias("chance"))


def comparable_uplift(traits: DataFrame) -> DataFrame:
    """The plain and the comparable uplift over visits with the columns of :func:`visit_traits`."""
    counts = checkpointed(
        traits.groupBy("exposed", *TRAITS).agg(
            F.count(F.lit(1)).alias("visits"), F.count_if(F.col("purchase_flag") == 1).alias("purchases")
        )
    )
    both_sides = counts.select("exposed").distinct().count() == 2
    weighted = exposure_chances(counts) if both_sides else counts.withColumn("chance", F.lit(0.5))
    seen, odds = F.col("exposed"), F.col("chance") / (1 - F.col("chance"))
    weighted = weighted.withColumn("weight", F.when(seen, 1.0).otherwise(odds))

    def rate(side: Column, weight: Column) -> Column:
        visits = F.sum(F.when(side, weight * F.col("visits")))
        return 100 * F.sum(F.when(side, weight * F.col("purchases"))) / visits

    return weighted.agg(
        F.coalesce(F.sum(F.when(seen, F.col("visits"))), F.lit(0)).alias("exposed_visits"),
        F.coalesce(F.sum(F.when(~seen, F.col("visits"))), F.lit(0)).alias("other_visits"),
        (rate(seen, F.lit(1.0)) - rate(~seen, F.lit(1.0))).alias("plain_uplift"),
        (rate(seen, F.lit(1.0)) - rate(~seen, F.col("weight"))).alias("comparable_uplift"),
    )


def uplift_comparable_visits(cs: Clickstream, sources: DataFrame) -> DataFrame:
    """How much higher the purchase rate of visits with an ad impression is, in percentage points:
    plainly, and against visits that were as likely to see one. NULL if all or none saw one."""
    return comparable_uplift(visit_traits(cs, sources))


purchase_rate_uplift_interval_job = on_tables(purchase_rate_uplift_interval)


def uplift_comparable_visits_job(spark: SparkSession, path: str) -> DataFrame:
    """Plain and comparable uplift of the tables under ``path``."""
    sources = spark.read.parquet(f"{path.rstrip('/')}/visit_sources.parquet")
    return uplift_comparable_visits(load_clickstream(spark, path), sources)


# --- The same results as plain SQL (DuckDB dialect) -----------------------------------------

PURCHASE_RATE_UPLIFT_INTERVAL_SQL = f"""
WITH v AS (
    SELECT user_id, purchase_flag AS p,
           CASE WHEN click > 0 THEN 'clicked' WHEN impression > 0 THEN 'impression_only' ELSE 'no_ad' END AS s
    FROM ({VISIT_SUMMARY_SQL}) x
),
w AS (SELECT * FROM v UNION ALL SELECT user_id, p, 'any_ad' FROM v WHERE s <> 'no_ad'),
r AS (SELECT s, count(*) AS n, 100.0 * sum(p) / count(*) AS rate FROM w GROUP BY s),
d AS (
    SELECT user_id, s, (100.0 * sum(p) - any_value(rate) * count(*)) / any_value(n) AS dev
    FROM w JOIN r USING (s) GROUP BY 1, 2
),
pairs(treatment, control) AS (VALUES ('clicked', 'no_ad'), ('impression_only', 'no_ad'),
                                     ('any_ad', 'no_ad'), ('clicked', 'impression_only')),
u AS (
    SELECT treatment, control, user_id, sum(CASE WHEN s = treatment THEN dev ELSE -dev END) AS dev
    FROM pairs JOIN d ON s IN (treatment, control) GROUP BY 1, 2, 3
),
e AS (SELECT treatment, control, sqrt(sum(dev * dev)) AS error FROM u GROUP BY 1, 2)
SELECT treatment, control, t.rate - c.rate AS gap_points,
       t.rate - c.rate - 1.96 * error AS low, t.rate - c.rate + 1.96 * error AS high
FROM pairs LEFT JOIN e USING (treatment, control)
LEFT JOIN r t ON t.s = treatment LEFT JOIN r c ON c.s = control
"""
