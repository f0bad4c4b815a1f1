"""Attribution and behaviour models: exact checks where the answer is known, held-out accuracy
where it is not."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoptrail.plans import attribution
from shoptrail.plans.campaign_table import visit_summary
from shoptrail.sources import load_clickstream
from shoptrail.sources.tables import clickstream_from_rows
from tests.edge_fixture import CAMPAIGNS_ROWS, EVENT_TYPES_ROWS, PAGES_ROWS, edge_clickstream


@pytest.fixture(scope="module")
def sf001(spark, data_root):
    return load_clickstream(spark, str(data_root / "sf0.01"))


def _single_visit_users(spark):
    """Made-up users with one visit each: inside or outside a campaign, with or without an ad
    impression, purchasing or not."""
    users, events = [], []
    plans = [
        ("Winter", True, True),
        ("Winter", True, False),
        ("Winter", False, True),
        ("Flash", True, True),
        (None, False, True),
        (None, False, False),
        (None, True, False),
    ]
    for i, (campaign, impression, purchase) in enumerate(plans):
        cookie, visit = f"k{i}", f"w{i}"
        users.append((100 + i, cookie, datetime(2020, 1, 1)))
        start = {
            "Winter": datetime(2020, 1, 12, 9),
            "Flash": datetime(2020, 1, 18, 12),
            None: datetime(2020, 3, 1, 9),
        }[campaign]
        kinds = [(1, 3)] + ([(4, 1)] if impression else []) + ([(3, 13)] if purchase else [])
        for seq, (event_type, page) in enumerate(kinds, start=1):
            t = start + timedelta(minutes=seq)
            events.append((visit, cookie, page, event_type, seq, t, t))
    return clickstream_from_rows(
        spark,
        users=users,
        events=events,
        pages=PAGES_ROWS,
        event_types=EVENT_TYPES_ROWS,
        campaigns=CAMPAIGNS_ROWS,
    )


def test_removal_effect_of_one_step_journeys_is_the_share_of_conversions(spark):
    cs = _single_visit_users(spark)
    result = {r["campaign_name"]: r for r in attribution.campaign_removal_effect(cs).collect()}
    # The Flash visit starts inside both periods; the later-starting Flash campaign wins.
    assert set(result) == {"Winter", "Flash", "(no campaign)"}
    assert result["Winter"]["conversion_probability"] == pytest.approx(4 / 7)
    assert result["Winter"]["removal_effect"] == pytest.approx(1 / 4)
    assert result["Flash"]["removal_effect"] == pytest.approx(1 / 4)
    assert result["(no campaign)"]["removal_effect"] == pytest.approx(2 / 4)
    assert sum(r["attributed_purchases"] for r in result.values()) == pytest.approx(4)
    assert result["Winter"]["journeys"] == 2 and result["(no campaign)"]["journeys"] == 4


def test_journeys_end_at_purchases(spark):
    steps = attribution.journey_steps(edge_clickstream(spark)).collect()
    by_user = {}
    for r in steps:
        by_user.setdefault(r["user_id"], []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: (r["journey"], r["step"]))
        for a, b in zip(rows, rows[1:]):
            if a["purchase_flag"] == 1:
                assert b["journey"] == a["journey"] + 1 and b["step"] == 1
            else:
                assert b["journey"] == a["journey"] and b["step"] == a["step"] + 1


def test_attribution_splits_all_purchases(sf001):
    result = attribution.campaign_removal_effect(sf001).collect()
    purchases = visit_summary(sf001).agg(F.sum("purchase_flag")).first()[0]
    assert sum(r["attributed_purchases"] for r in result) == pytest.approx(purchases)
    assert all(0.0 <= r["removal_effect"] <= 1.0 for r in result)


def test_journey_steps_match_a_per_user_walk(sf001):
    """The day-bucketed numbering equals walking each user's visits in order."""
    steps = attribution.journey_steps(sf001).toPandas()
    expected_moves = {}
    checked = 0
    for _, visits in steps.sort_values(["visit_start_time", "visit_id"]).groupby("user_id"):
        journey, step, prev = 0, 0, None
        rows = list(visits.itertuples())
        for i, r in enumerate(rows):
            step += 1
            assert (r.journey, r.step) == (journey, step)
            if prev is None:
                assert pd.isna(r.prev_state) and pd.isna(r.prev_flag)
            else:
                assert (r.prev_state, r.prev_flag) == (prev.state, prev.purchase_flag)
            assert bool(r.last_of_user) == (i == len(rows) - 1)
            opens = prev is None or prev.purchase_flag == 1
            move = (attribution.START if opens else prev.state, r.state)
            expected_moves[move] = expected_moves.get(move, 0) + 1
            if r.purchase_flag == 1:
                end = (r.state, attribution.CONVERSION)
                journey, step = journey + 1, 0
            elif i == len(rows) - 1:
                end = (r.state, attribution.NULL)
            else:
                end = None
            if end:
                expected_moves[end] = expected_moves.get(end, 0) + 1
            prev = r
            checked += 1
    assert checked == len(steps) > 1000
    counted = attribution.transition_counts(attribution.journey_steps(sf001)).collect()
    assert {(r["from_state"], r["to_state"]): r["num"] for r in counted} == expected_moves


def test_single_touch_credit_matches_a_per_user_walk(sf001):
    result = {
        r["campaign_name"]: r
        for r in attribution.first_last_touch_attribution(sf001).collect()
    }
    steps = attribution.journey_steps(sf001).toPandas()
    first, last, touching = {}, {}, {}
    for _, visits in steps.sort_values(["visit_start_time", "visit_id"]).groupby("user_id"):
        journey = []
        for r in visits.itertuples():
            journey.append(r.state)
            if r.purchase_flag == 1:
                first[journey[0]] = first.get(journey[0], 0) + 1
                last[journey[-1]] = last.get(journey[-1], 0) + 1
                for state in set(journey):
                    touching[state] = touching.get(state, 0) + 1
                journey = []
    assert set(result) == set(touching)
    for state, row in result.items():
        assert row["converting_journeys"] == touching[state]
        assert row["first_touch_purchases"] == first.get(state, 0)
        assert row["last_touch_purchases"] == last.get(state, 0)
    purchases = int(steps["purchase_flag"].sum())
    assert sum(r["first_touch_purchases"] for r in result.values()) == purchases


def test_single_touch_credit_of_one_step_journeys(spark):
    result = {
        r["campaign_name"]: tuple(r)[1:]
        for r in attribution.first_last_touch_attribution(_single_visit_users(spark)).collect()
    }
    assert result == {"Winter": (1, 1, 1), "Flash": (1, 1, 1), "(no campaign)": (2, 2, 2)}
