"""Analyses of uplift, repeat purchases, ownership and unusual days equal their plain SQL statements,
and keep to what a hand-worked case or a simulation says."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest

from shoptrail.plans import ownership, repurchase, unusual, uplift
from shoptrail.sources.tables import clickstream_from_rows, table_path
from tests.conftest import TABLES
from tests.edge_fixture import edge_clickstream

CASES = {
    "interval": (uplift.purchase_rate_uplift_interval_job, uplift.PURCHASE_RATE_UPLIFT_INTERVAL_SQL),
    "repurchase": (repurchase.repeat_purchase_curve_job, repurchase.REPEAT_PURCHASE_CURVE_SQL),
    "owner": (ownership.owner_at_visit_job, ownership.OWNER_AT_VISIT_SQL),
    "unusual": (unusual.unusual_days_job, unusual.UNUSUAL_DAYS_SQL),
}


def comparable(rows):
    return sorted(repr(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r)) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES)
def test_matches_sql(spark, data_root, case, scale):
    job, sql = CASES[case]
    path = str(data_root / scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(path, name)}'")
    expected = con.execute(sql)
    columns = [c[0] for c in expected.description]
    found = job(spark, path)
    assert found.columns == columns
    assert comparable(found.collect()) == comparable(expected.fetchall())


VISIT = "user_id long, visit_id string, visit_start_time timestamp_ntz, purchase_flag int, " \
        "campaign_name string, impression long, click long"


def test_interval_covers_the_true_gap(spark):
    """Made-up visits of users with a habit of their own: nearly all intervals hold the true gap of 10
    points, although visits of one user are alike."""
    random = np.random.default_rng(7)
    covered = 0
    for _ in range(20):
        rows = []
        for user in range(400):
            habit = random.choice([0.1, 0.7])
            for visit in range(random.integers(1, 8)):
                seen = int(random.random() < 0.5)
                rows.append((user, f"{user}-{visit}", None, int(random.random() < habit + 0.1 * seen), None, seen, 0))
        found = uplift.purchase_rate_uplift_interval(None, spark.createDataFrame(rows, VISIT)).collect()
        gaps = {(r.treatment, r.control): r for r in found}
        assert gaps["clicked", "no_ad"].low is None and gaps["clicked", "no_ad"].gap_points is None
        covered += gaps["any_ad", "no_ad"].low <= 10 <= gaps["any_ad", "no_ad"].high
    assert covered >= 17


def test_comparable_uplift_finds_a_planted_effect(spark):
    """Made-up visits: evening visits see more ads and buy more anyway; an ad adds 5 points."""
    random = np.random.default_rng(3)
    rows = []
    for _ in range(60_000):
        hour, phone = int(random.integers(0, 24)), bool(random.random() < 0.4)
        odds = 0.2 * (4 if hour >= 18 else 1) * (1.5 if phone else 1)
        seen = bool(random.random() < odds / (1 + odds))
        bought = random.random() < 0.1 + 0.4 * (hour >= 18) + 0.05 * seen
        rows.append((seen, int(bought), None, "email", "Phone" if phone else None, 2, hour, False, False))
    schema = "exposed boolean, purchase_flag int, campaign_name string, channel string, device string, " \
             "weekday int, hour int, came_before boolean, bought_before boolean"
    traits = spark.createDataFrame(rows, schema)
    found = uplift.comparable_uplift(traits).first()
    assert found.exposed_visits + found.other_visits == len(rows)
    assert found.plain_uplift > 12
    assert found.comparable_uplift == pytest.approx(5, abs=1.5)
    alone = uplift.comparable_uplift(traits.where("exposed")).first()
    assert (alone.other_visits, alone.plain_uplift, alone.comparable_uplift) == (0, None, None)
    assert tuple(uplift.comparable_uplift(traits.limit(0)).first()) == (0, 0, None, None)


def test_repeat_purchase_curve_by_hand(spark):
    """Five made-up buyers: two buy again after 2 days, one after 5; two are lost after 3 and 9 days."""
    start = datetime(2026, 1, 1)
    times = {1: [0, 2], 2: [1, 3.9, 8], 3: [2, 7], 4: [6], 5: [0]}
    rows = [
        (user, f"{user}-{i}", start + timedelta(days=day), 1, "May", 0, 0)
        for user, days in times.items()
        for i, day in enumerate(days)
    ]
    rows.append((9, "last", start + timedelta(days=9.5), 0, None, 0, 0))
    found = repurchase.repeat_purchase_curve(None, spark.createDataFrame(rows, VISIT)).collect()
    assert [tuple(r)[:4] for r in sorted(found, key=lambda r: r.days)] == [("May", 2, 5, 2), ("May", 5, 2, 1)]
    assert sorted(r.share_waiting for r in found) == pytest.approx([0.3, 0.6])


def test_empty_tables(spark):
    none = clickstream_from_rows(spark)
    assert repurchase.repeat_purchase_curve(none).count() == 0
    assert ownership.owner_at_visit(none).count() == 0
    assert unusual.unusual_days(none).count() == 0
    assert [r.gap_points for r in uplift.purchase_rate_uplift_interval(none).collect()] == [None] * 4


def test_later_owners_change_no_earlier_visit(spark):
    cs = edge_clickstream(spark)
    before = ownership.owner_at_visit(cs).collect()
    late = spark.createDataFrame([(99, "c1", datetime(2020, 2, 1))], cs.users.schema)
    after = ownership.owner_at_visit(type(cs)(cs.users.union(late), cs.events, cs.pages, cs.event_types, cs.campaigns))
    changed = {*after.collect()} - {*before}
    assert [(r.visit_id, r.user_id) for r in changed] == [("v6", 99)]
