"""Hand-worked results on the small edge clickstream, plus the SQL statements on the same rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import events as event_steps
from shoptrail.operators.events import distinct_events
from shoptrail.plans import (
    behaviour,
    campaign_analysis,
    campaign_table,
    funnel,
    insights,
    quality,
)
from shoptrail.sources.tables import clickstream_from_rows
from tests.cases import EXACT_CASES
from tests.conftest import as_multiset, duck_rows
from tests.edge_fixture import edge_clickstream, edge_frames


@pytest.fixture(scope="module")
def cs(spark):
    return edge_clickstream(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_users(cs):
    assert rows(behaviour.user_count(cs)) == [(2,)]
    assert rows(behaviour.avg_cookies_per_user(cs)) == [(3.0,)]  # 2.5 rounds up


def test_monthly_visits(cs):
    by_user = rows(behaviour.monthly_visits_by_user(cs))
    assert [(r[2], r[3]) for r in by_user] == [(1, 2), (2, 3), (1, 1), (2, 1)]
    assert by_user[0][0] == "January  " and by_user[0][1] == datetime(2020, 1, 1)
    assert sorted((r[0].strip(), r[2]) for r in rows(behaviour.monthly_visits(cs))) == [
        ("February", 2),
        ("January", 5),
    ]


def test_event_mix_and_shares(cs):
    assert sorted((r[1], r[0]) for r in rows(behaviour.events_by_type(cs))) == [
        (1, 13), (2, 7), (3, 5), (4, 5), (5, 1)
    ]
    assert rows(behaviour.purchase_visit_pct(cs)) == [(62.5,)]
    assert rows(behaviour.purchase_visit_pct_distinct(cs)) == [(50.0,)]
    assert rows(behaviour.checkout_abandon_pct(cs)) == [(25.0,)]
    assert rows(behaviour.checkout_abandon_pct_exact(cs)) == [(12.5,)]


def test_top_pages_ties_go_to_lower_page(cs):
    assert rows(behaviour.top_pages(cs)) == [(8, 1), (8, 3), (5, 4)]
    assert rows(behaviour.top_pages_by_views(cs)) == [(4, 3), (3, 4), (2, 1)]


def test_categories(cs):
    assert sorted(rows(behaviour.category_activity(cs))) == [("A", 13, 6), ("B", 2, 1)]
    assert sorted(rows(behaviour.category_page_views(cs))) == [("A", 7, 6), ("B", 1, 1)]
    assert sorted(rows(behaviour.top_purchased_products(cs))) == [
        (1, "Gamma"), (2, "Alpha"), (2, "Beta")
    ]


def test_product_funnel(cs):
    assert sorted(rows(funnel.product_stats(cs))) == [(1, 4, 4, 2, 2), (2, 3, 2, 0, 2)]
    assert sorted(rows(funnel.funnel_complete(cs))) == [
        (1, 4, 4, 2, 2), (2, 3, 2, 0, 2), (3, 1, 1, 0, 1)
    ]
    assert rows(funnel.product_category_stats(cs)) == [("A", 7, 6, 2, 4)]
    assert rows(funnel.top_product(cs)) == [("Alpha",)]
    assert rows(funnel.most_abandoned_product(cs)) == [("Alpha", 50.0)]
    assert rows(funnel.best_view_to_purchase(cs)) == [("Beta", 66.7)]


def test_average_rates_round_as_specified(cs):
    assert rows(funnel.avg_view_to_cart_product(cs)) == [(83.34,)]  # once would give 83.33
    assert rows(funnel.avg_view_to_cart_category(cs)) == [(85.71,)]
    assert rows(funnel.avg_cart_to_purchase_product(cs)) == [(75.0,)]
    assert rows(funnel.avg_cart_to_purchase_category(cs)) == [(66.67,)]


def test_product_leaders_break_ties_by_name(cs):
    assert sorted(rows(funnel.product_leaders(cs))) == [
        ("cart_adds", "Alpha", 4), ("purchases", "Alpha", 2), ("views", "Alpha", 4)
    ]


def test_campaign_table(cs):
    table = sorted(
        (r.visit_id, r.campaign_name or "", r.user_id, r.page_views, r.cart_adds,
         r.purchase_flag, r.impression, r.click, r.cart_products)
        for r in campaign_table.campaign_to_cart(cs).collect()
    )
    assert table == [
        ("v1", "Winter", 1, 3, 2, 1, 1, 1, "Beta, Alpha"),
        ("v2", "Winter", 1, 3, 1, 0, 1, 0, "Alpha"),
        ("v3", "", 2, 2, 1, 1, 0, 0, "Alpha"),
        ("v3", "Winter", 2, 2, 1, 1, 0, 0, "Alpha"),
        ("v4", "Flash", 2, 2, 2, 1, 2, 0, "Beta"),
        ("v4", "Winter", 2, 2, 2, 1, 2, 0, "Beta"),
        ("v5", "", 2, 1, 1, 1, None, None, "Gamma"),
        ("v6", "", 1, 1, 0, 0, None, None, None),
        ("v8", "Winter", 2, 1, 0, 0, 0, 0, None),
    ]


def test_insights(cs):
    assert rows(insights.visit_count(cs)) == [(9,)]
    assert rows(insights.impression_visit_share(cs)) == [(9, 2, 22.2)]
    assert rows(insights.purchase_visit_share(cs)) == [(9, 6, 66.7)]
    assert rows(insights.purchases_after_impression(cs)) == [(6, 1, 16.7)]
    assert rows(insights.purchases_after_impression_no_click(cs)) == [(6, 0, 0.0)]
    assert rows(insights.campaign_conversion(cs)) == [(2, 1, 50.0)]
    assert rows(insights.campaign_non_conversion(cs)) == [(2, 1, 50.0)]
    assert rows(insights.non_campaign_conversion(cs)) == [(5, 3, 60.0)]
    assert rows(insights.avg_cart_items_campaign(cs)) == [(2.0,)]
    assert rows(insights.avg_cart_items_non_campaign(cs)) == [(2.0,)]
    assert rows(insights.total_cart_items_campaign(cs)) == [(3,)]
    assert rows(insights.total_cart_items_non_campaign(cs)) == [(3,)]


def test_visit_summary(cs):
    summary = {r.visit_id: r for r in campaign_table.visit_summary(cs).collect()}
    assert sorted(summary) == ["v1", "v2", "v3", "v4", "v5", "v6", "v8"]
    assert summary["v3"].campaign_name is None  # starts a minute before the campaign
    assert (summary["v4"].campaign_name, summary["v4"].page_views, summary["v4"].cart_adds) == (
        "Flash", 1, 1
    )
    assert [summary[v].impression for v in ("v3", "v4", "v6", "v5")] == [1, 1, 1, 0]


def test_campaign_analyses(cs):
    assert sorted(rows(campaign_analysis.items_purchased_by_exposure(cs))) == [
        (False, 1, 1, 1.0, 1.0), (True, 3, 4, 1.33, 4.0)
    ]
    exposure = {
        (r.campaign_name, r.exposed): (r.num_users, r.num_visits, r.purchases)
        for r in campaign_analysis.campaign_user_exposure(cs).collect()
    }
    assert exposure == {
        ("Winter", True): (1, 2, 1), ("Winter", False): (1, 1, 0), ("Flash", True): (1, 1, 1)
    }
    segments = {
        r.segment: (r.purchases, r.num_visits)
        for r in campaign_analysis.ad_segment_conversion(cs).collect()
    }
    assert segments == {"clicked": (1, 1), "impression_only": (2, 4), "no_ad": (1, 2)}
    uplift = {
        (r.treatment, r.control): r.uplift_points
        for r in campaign_analysis.purchase_rate_uplift(cs).collect()
    }
    assert uplift == {
        ("clicked", "no_ad"): 50.0, ("impression_only", "no_ad"): 0.0,
        ("any_ad", "no_ad"): 10.0, ("clicked", "impression_only"): 50.0,
    }
    card = {
        r.campaign_name: (r.num_visits, r.conversions, r.items_purchased)
        for r in campaign_analysis.campaign_scorecard(cs).collect()
    }
    assert card == {"Winter": (3, 1, 2), "Flash": (1, 1, 1)}
    repeat = {
        r.campaign_name: (r.buyers, r.repeat_buyers)
        for r in campaign_analysis.campaign_repeat_purchases(cs).collect()
    }
    assert repeat == {"Winter": (1, 0), "Flash": (1, 0)}


@pytest.mark.parametrize("name,analysis,sql,schema", EXACT_CASES, ids=[c[0] for c in EXACT_CASES])
def test_sql_statements_agree_on_edge_rows(cs, name, analysis, sql, schema):
    df = analysis(cs)
    columns, expected = duck_rows(sql, frames=edge_frames())
    assert columns == df.columns
    assert as_multiset(df.collect()) == as_multiset(expected)


@pytest.mark.parametrize("name,analysis,sql,schema", EXACT_CASES, ids=[c[0] for c in EXACT_CASES])
def test_empty_tables(spark, name, analysis, sql, schema):
    from shoptrail.sources.tables import clickstream_from_rows

    empty = clickstream_from_rows(spark)
    df = analysis(empty)
    frames = {k: v.iloc[0:0] for k, v in edge_frames().items()}
    columns, expected = duck_rows(sql, frames=frames)
    assert as_multiset(df.collect()) == as_multiset(expected)


def test_funnel_drop_off_per_category(cs):
    got = sorted(rows(funnel.funnel_drop_off(cs)))
    # Category A: v1 buys after checkout, v2 reaches checkout, v3, v4 and v7 stop at the cart
    # (v3 buys without viewing the checkout page). Category B: v5 stops at the cart.
    assert got == [
        ("A", 1, "product_view", 5, 0, 0.0),
        ("A", 2, "cart_add", 5, 3, 60.0),
        ("A", 3, "checkout", 2, 1, 50.0),
        ("A", 4, "purchase", 1, None, None),
        ("B", 1, "product_view", 1, 0, 0.0),
        ("B", 2, "cart_add", 1, 1, 100.0),
        ("B", 3, "checkout", 0, 0, None),
        ("B", 4, "purchase", 0, None, None),
    ]


def test_time_to_purchase_per_campaign(cs):
    got = sorted(rows(campaign_analysis.time_to_purchase(cs)))
    # v1 starts in Winter and buys at its eighth event; v4 starts where Winter and Flash overlap
    # (the later-starting Flash wins) and buys at its fourth; v3 starts a minute before Winter
    # and buys at its fifth; v5 buys twice, first at its second event.
    assert got == [
        ("(no campaign)", 2, 2.5, 4.0, 2.5),
        ("Flash", 1, 3.0, 3.0, 3.0),
        ("Winter", 1, 7.0, 7.0, 7.0),
    ]


def test_events_are_spread_over_all_shuffle_partitions(spark):
    rows = [(f"v{i}", "c", 1, 1, 1, None, None) for i in range(200)]
    events = distinct_events(clickstream_from_rows(spark, events=rows).events)
    spread = events.select(F.spark_partition_id()).distinct().count()
    assert spread == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_more_events_are_spread_over_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(event_steps, "EVENTS_PER_TASK", 10)
    rows = [(f"v{i}", "c", 1, 1, 1, None, None) for i in range(200)]
    events = distinct_events(clickstream_from_rows(spark, events=rows).events)
    assert events.rdd.getNumPartitions() == 20


def test_sequence_check_shuffles_the_events_once(cs, capsys):
    quality.visit_sequence_check(cs).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
