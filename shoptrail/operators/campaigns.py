"""Matching event times to campaign periods without a nested-loop join.

A range condition (``start_date < t < end_date``) cannot be hashed, so a plain join would pair
every event with every campaign. Instead the campaign dimension is expanded into a calendar: one
row per day a campaign touches, holding the day's campaigns as an array sorted by priority
(latest start first, then highest id). Events join that calendar on their calendar date, an
equality the planner can hash or broadcast, and the exact bounds are then checked on the
handful of campaigns of that day. The calendar grows with the number of campaign-days, not with
the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.events import distinct_events
from shoptrail.sources.tables import EVENT_COLUMNS, Clickstream

CAMPAIGN_FIELDS = ["start_date", "campaign_id", "campaign_name", "end_date"]


def campaign_calendar(campaigns: DataFrame) -> DataFrame:
    """``(day, campaigns)``: for every day touched by a campaign period, the campaigns whose
    period touches it, as structs sorted by start descending, then campaign_id descending."""
    periods = campaigns.select(*CAMPAIGN_FIELDS).where(F.col("end_date") >= F.col("start_date"))
    days = periods.withColumn(
        "day", F.explode(F.sequence(F.to_date("start_date"), F.to_date("end_date")))
    )
    return days.groupBy("day").agg(
        F.sort_array(F.collect_list(F.struct(*CAMPAIGN_FIELDS)), asc=False).alias("campaigns")
    )


def with_day_campaigns(df: DataFrame, time_col: str, campaigns: DataFrame) -> DataFrame:
    """Attach ``campaigns``, the candidate campaigns of ``time_col``'s day (NULL if none)."""
    calendar = campaign_calendar(campaigns)
    keyed = df.withColumn("_day", F.to_date(time_col))
    joined = keyed.join(calendar, keyed["_day"] == calendar["day"], "left")
    return joined.drop("_day", "day")


def strictly_containing(time_col: str) -> Column:
    """The day's campaigns whose open period (start_date, end_date) contains the time."""
    t = F.col(time_col)
    return F.coalesce(
        F.filter("campaigns", lambda c: (c["start_date"] < t) & (t < c["end_date"])),
        F.array(),
    )


def running_at(time_col: str) -> Column:
    """The campaign whose closed period [start_date, end_date] contains the time; on overlap
    the latest start wins, then the highest campaign_id. NULL if none."""
    t = F.col(time_col)
    hits = F.filter("campaigns", lambda c: (c["start_date"] <= t) & (t <= c["end_date"]))
    return F.get(hits, 0)


def tag_campaigns(cs: Clickstream) -> DataFrame:
    """Each distinct event paired with every campaign whose open period strictly contains its
    time; an event in no campaign keeps one row with NULL campaign_id and campaign_name."""
    events = distinct_events(cs.events)
    tagged = with_day_campaigns(events, "event_time", cs.campaigns)
    exploded = tagged.withColumn("_c", F.explode_outer(strictly_containing("event_time")))
    return exploded.select(
        *EVENT_COLUMNS,
        F.col("_c.campaign_id").alias("campaign_id"),
        F.col("_c.campaign_name").alias("campaign_name"),
    )
