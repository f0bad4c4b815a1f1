"""Rolling unique visitors against exact counts, and loads in several parts against one."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shoptrail.plans import visitors
from shoptrail.sources.tables import EVENTS, read_table


def test_estimates_are_near_exact_counts_however_events_arrive(spark, data_root, tmp_path):
    events = read_table(spark, str(data_root / "sf0.01"), EVENTS)
    location = str(tmp_path / "daily")
    late = F.pmod(F.xxhash64("visit_id"), F.lit(3)) == 0
    for part in (events.where(~late), events.where(late), events.limit(500)):
        visitors.add_daily_visitors(part, location)
    found = {r.visit_date: r for r in visitors.rolling_unique_visitors(spark, location).collect()}
    seen = {}
    for day, cookie in events.select(F.to_date("event_time"), "cookie_id").distinct().collect():
        seen.setdefault(day, set()).add(cookie)
    first, last = min(seen), max(seen)
    assert sorted(found) == [first + timedelta(days=i) for i in range((last - first).days + 1)]
    for day, row in found.items():
        for days in visitors.PERIODS:
            exact = len(set().union(*(seen.get(day - timedelta(days=i), set()) for i in range(days))))
            assert row[f"visitors_{days}d"] == pytest.approx(exact, rel=0.02)
    everyone = len(set().union(*seen.values()))
    assert visitors.unique_visitors(spark, location, first, last) == pytest.approx(everyone, rel=0.02)
    assert visitors.unique_visitors(spark, location, last + timedelta(days=1), last + timedelta(days=9)) == 0


def test_no_events(spark, data_root, tmp_path):
    events = read_table(spark, str(data_root / "sf0.001"), EVENTS)
    visitors.add_daily_visitors(events.limit(0), str(tmp_path / "none"))
    assert visitors.rolling_unique_visitors(spark, str(tmp_path / "none")).count() == 0
