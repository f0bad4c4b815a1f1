"""Linked and inactive users, nightly figures and open-cart alerts against their SQL, and what happens
when they run again."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from shoptrail.plans import accounts, nightly
from shoptrail.session import saved_location
from shoptrail.sources import load_clickstream
from shoptrail.sources.sinks import saved_table
from shoptrail.sources.tables import EVENTS, EVENTS_SCHEMA, clickstream_from_rows, read_table, table_path
from shoptrail.streaming import alerts
from shoptrail.streaming.source import event_stream
from tests.conftest import TABLES, as_multiset

CASES = {
    "linked": (accounts.merge_linked_users_job, accounts.MERGE_LINKED_USERS_SQL),
    "inactive": (accounts.erase_inactive_users_job, accounts.ERASE_INACTIVE_USERS_SQL),
    "nightly": (nightly.nightly_figures_job, nightly.NIGHTLY_FIGURES_SQL),
    "alerts": (alerts.open_cart_alerts_stream_job, alerts.OPEN_CART_ALERTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES)
def test_matches_sql(spark, data_root, case, scale):
    job, sql = CASES[case]
    folder = data_root / scale
    if not folder.is_dir():
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(str(folder), name)}'")
    expected = con.execute(sql)
    columns = [c[0] for c in expected.description]
    found = job(spark, str(folder))
    assert found.columns == columns
    assert as_multiset(found.collect()) == as_multiset(expected.fetchall())


def test_nobody_is_left_to_erase(spark, data_root):
    path = str(data_root / "sf0.001")
    cs = load_clickstream(spark, path)
    sources = spark.read.parquet(table_path(path, "visit_sources"))
    root = saved_location(spark, "inactive_test", path)
    assert accounts.erase_inactive_users(cs, sources, root).count()
    users, events, left = (saved_table(spark, root, t) for t in ("shop_users", "visit_events", "visit_sources"))
    assert (users.schema, events.schema, left.schema) == (cs.users.schema, cs.events.schema, sources.schema)
    emptied = cs.events.join(events, "visit_id", "left_anti").select("visit_id").distinct()
    assert emptied.count()
    assert as_multiset(left.collect()) == as_multiset(sources.join(emptied, "visit_id", "left_anti").collect())
    kept = clickstream_from_rows(spark)
    kept = type(kept)(users, events, cs.pages, cs.event_types, cs.campaigns)
    assert accounts.erase_inactive_users(kept, left, f"{root}-again").count() == 0


def test_users_linked_through_a_chain_and_a_shared_cookie(spark):
    day = datetime(2026, 1, 1)
    chain = [(u, f"chain{c}", day) for u in range(10, 30) for c in (u, u + 1)]
    shared = [(u, "shared", day) for u in range(100, 400)]
    cs = clickstream_from_rows(spark, users=[*chain, *shared, *shared[:5], (5, "own", day)])
    people = {(r.person_id, r.num_users, r.num_cookies) for r in accounts.merge_linked_users(cs).collect()}
    assert people == {(10, 20, 21), (100, 300, 1), (5, 1, 1)}
    assert accounts.merge_linked_users(clickstream_from_rows(spark)).count() == 0


def test_nights_are_published_once(spark, data_root, tmp_path):
    events = read_table(spark, str(data_root / "sf0.001"), EVENTS)
    location = str(tmp_path / "figures")
    nightly.publish_nightly_figures(events.limit(0), location)
    assert nightly.published_figures(spark, location) is None
    for day in (date(2026, 1, 20), date(2026, 1, 21), date(2026, 1, 21), date(2026, 4, 1), None, None):
        nightly.publish_nightly_figures(events, location, day)
    found = nightly.published_figures(spark, location)
    assert as_multiset(found.collect()) == as_multiset(nightly.nightly_figures(events).collect())


def event(visit, event_type, number, minutes):
    at = datetime(2026, 1, 1) + timedelta(minutes=minutes)
    return (visit, "c", 3, event_type, number, at, at)


def test_alerts_survive_restarts(spark, tmp_path):
    # Made-up arrivals in three files; the minute of arrival is the last number.
    files = [
        [event("left", 2, 1, 0), event("bought", 2, 1, 1), event("just in time", 2, 1, 2),
         event("added again", 2, 1, 3), event("added again", 2, 1, 3), event("late purchase", 2, 1, 4)],
        [event("bought", 3, 2, 30), event("just in time", 3, 2, 62), event("added again", 2, 2, 63)],
        [event("late purchase", 3, 2, 90), event("left", 2, 2, 100), event("too new", 2, 1, 120),
         event("clock", 1, 1, 180)],
    ]
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "alerts", "checkpoint"))
    for rows in files:
        spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):
            alerts.append_open_cart_alerts(event_stream(spark, landing), out, checkpoint)
    found = {(r.visit_id, r.alert_at.hour * 60 + r.alert_at.minute, r.num_adds) for r in spark.read.parquet(out).collect()}
    assert found == {("left", 60, 1), ("late purchase", 64, 1), ("added again", 123, 2)}
    assert spark.read.parquet(out).where(F.col("cookie_id") != "c").count() == 0
    assert spark.read.parquet(out).count() == 3


def test_carts_of_a_file_that_lands_late_are_judged(spark, tmp_path):
    # Made-up arrivals; the second file holds earlier ones than the first.
    files = [[event("first", 2, 1, 100), event("clock", 1, 1, 180)], [event("late", 2, 1, 0), event("late", 2, 2, 30)]]
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "alerts", "checkpoint"))
    for rows in files:
        spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        alerts.append_open_cart_alerts(event_stream(spark, landing), out, checkpoint)
    found = {(r.visit_id, r.alert_at.hour * 60 + r.alert_at.minute, r.num_adds) for r in spark.read.parquet(out).collect()}
    assert found == {("first", 160, 1), ("late", 90, 2)}
