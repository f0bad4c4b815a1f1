"""Days that stand out from what is usual for a page or a campaign."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.events import distinct_events
from shoptrail.plans.campaign_table import IMPRESSION_CODE, PAGE_VIEW_CODE
from shoptrail.plans.runner import on_tables
from shoptrail.session import checkpointed
from shoptrail.sources.tables import Clickstream

MIN_SCORE = 5.0
# Other days of the same weekday that make a comparison; with fewer, all other days are used.
SAME_WEEKDAY = 8
# Standard deviations of a normal distribution in its median distance from the median.
SPREAD = 1.4826


def scored_days(counts: np.ndarray, weekdays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The expected count of each day and how far it is off, judged by the other days alone."""
    expected, score = np.zeros(len(counts)), np.zeros(len(counts))
    for i, count in enumerate(counts):
        others = weekdays == weekdays[i]
        others[i] = False
        if others.sum() < SAME_WEEKDAY:
            others[:] = True
            others[i] = False
        if not others.any():
            continue
        expected[i] = np.median(counts[others])
        spread = SPREAD * np.median(np.abs(counts[others] - expected[i]))
        score[i] = (count - expected[i]) / max(1.0, np.sqrt(expected[i]), spread)
    return expected, score


def unusual_days(cs: Clickstream, min_score: float = MIN_SCORE) -> DataFrame:
    """Days with far more or fewer page views of a page, or ad impressions during a campaign, than usual.

    Counts are compared with those of the same weekday by median and median distance, which single wild
    days don't move. The first and the last date of the data may be incomplete and are left out. A task
    gets the daily counts of one page or campaign, never its events.
    """
    day = F.to_date("event_time").alias("event_date")
    wanted = F.col("event_type").isin(PAGE_VIEW_CODE, IMPRESSION_CODE)
    daily = checkpointed(
        distinct_events(cs.events)
        .groupBy(day, "event_type", F.when(F.col("event_type") == PAGE_VIEW_CODE, F.col("page_id")).alias("id"))
        .agg(F.count(F.lit(1)).alias("num_events"))
    )
    first, last = daily.agg(F.min("event_date"), F.max("event_date")).first()
    inner = daily.where(wanted & (F.col("event_date") > F.lit(first)) & (F.col("event_date") < F.lit(last)))
    pages = inner.where(F.col("id").isNotNull()).select(F.lit("page").alias("kind"), "id", "event_date", "num_events")
    # A page's days are those of the data, a campaign's those that lie in it from midnight to midnight.
    page_days = pages.groupBy("kind", "id").agg(
        F.map_from_entries(F.collect_list(F.struct("event_date", "num_events"))).alias("counts")
    ).withColumns({"start": F.date_add(F.lit(first), 1), "end": F.date_sub(F.lit(last), 1)})
    shown = inner.where(F.col("event_type") == IMPRESSION_CODE).groupBy("event_date").agg(
        F.sum("num_events").alias("num_events")
    )
    all_shown = shown.agg(
        F.map_from_entries(F.collect_list(F.struct("event_date", "num_events"))).alias("counts")
    )
    starts = F.to_date("start_date")
    campaign_days = (
        cs.campaigns.select(
            F.lit("campaign").alias("kind"),
            F.col("campaign_id").alias("id"),
            F.when(F.col("start_date") == starts.cast("timestamp_ntz"), starts)
            .otherwise(F.date_add(starts, 1))
            .alias("start"),
            F.date_sub(F.to_date("end_date"), 1).alias("end"),
        )
        .withColumns(
            {"start": F.greatest("start", F.date_add(F.lit(first), 1)), "end": F.least("end", F.date_sub(F.lit(last), 1))}
        )
        .join(F.broadcast(all_shown))  # one row with a count per date
    )
    columns = ["kind", "id", "counts", "start", "end"]
    series = (
        page_days.select(*columns)
        .union(campaign_days.select(*columns))
        .where("start <= end")
        .withColumn("dates", F.sequence("start", "end"))
        .select(
            "kind", "id", "dates",
            F.transform("dates", lambda d: F.coalesce(F.element_at("counts", d), F.lit(0))).alias("counts"),
            F.transform("dates", F.weekday).alias("weekdays"),
        )
    )

    def judged(frames):
        for frame in frames:
            scored = [scored_days(*pair) for pair in zip(frame["counts"], frame["weekdays"], strict=True)]
            yield frame[["kind", "id", "dates", "counts"]].assign(
                expected=pd.Series([s[0] for s in scored], dtype=object, index=frame.index),
                score=pd.Series([s[1] for s in scored], dtype=object, index=frame.index),
            )

    schema = "kind string, id int, dates array<date>, counts array<long>, expected array<double>, score array<double>"
    return (
        series.mapInPandas(judged, schema)
        .select("kind", "id", F.inline(F.arrays_zip("dates", "counts", "expected", "score")))
        .where(F.abs("score") >= min_score)
        .select(
            "kind", "id", F.col("dates").alias("event_date"), F.col("counts").alias("num_events"), "expected", "score"
        )
    )


unusual_days_job = on_tables(unusual_days)


# --- The same result as plain SQL (DuckDB dialect) ------------------------------------------

UNUSUAL_DAYS_SQL = """
WITH e AS (SELECT DISTINCT * FROM visit_events),
b AS (SELECT min(CAST(event_time AS DATE)) AS first, max(CAST(event_time AS DATE)) AS last FROM e),
days AS (SELECT CAST(unnest(generate_series(first + 1, last - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
grid AS (
    SELECT 'page' AS kind, page_id AS id, d
    FROM (SELECT DISTINCT page_id FROM e, b WHERE event_type = 1 AND page_id IS NOT NULL
          AND CAST(event_time AS DATE) > first AND CAST(event_time AS DATE) < last) p, days
    UNION ALL
    SELECT 'campaign', campaign_id, d FROM campaign_identifier, days
    WHERE d >= start_date AND d + INTERVAL 1 DAY <= end_date
),
n AS (
    SELECT 'page' AS kind, page_id AS id, CAST(event_time AS DATE) AS d, count(*) AS n
    FROM e WHERE event_type = 1 GROUP BY ALL
),
m AS (SELECT CAST(event_time AS DATE) AS d, count(*) AS n FROM e WHERE event_type = 4 GROUP BY ALL),
c AS (
    SELECT grid.kind, grid.id, grid.d, coalesce(n.n, CASE WHEN grid.kind = 'campaign' THEN m.n END, 0) AS n
    FROM grid LEFT JOIN n ON n.kind = grid.kind AND n.id = grid.id AND n.d = grid.d LEFT JOIN m ON m.d = grid.d
),
o AS (
    SELECT a.kind, a.id, a.d, a.n, b.n AS other, dayofweek(a.d) = dayofweek(b.d) AS same,
           count(*) FILTER (WHERE dayofweek(a.d) = dayofweek(b.d)) OVER (PARTITION BY a.kind, a.id, a.d) AS k
    FROM c a JOIN c b ON a.kind = b.kind AND a.id = b.id AND a.d <> b.d
),
x AS (SELECT *, median(other) OVER (PARTITION BY kind, id, d) AS expected FROM o WHERE k < 8 OR same),
s AS (
    SELECT kind, id, d, n, any_value(expected) AS expected, (n - any_value(expected)) / greatest(1,
        sqrt(any_value(expected)), 1.4826 * median(abs(other - expected))) AS score
    FROM x GROUP BY 1, 2, 3, 4
)
SELECT kind, id, d AS event_date, n AS num_events, expected, score FROM s WHERE abs(score) >= 5
"""
