"""The customer analyses equal their plain SQL statements, and every event is human or automated."""

from __future__ import annotations

import os

import duckdb
import pytest

from shoptrail.plans import campaign_analysis, customers
from shoptrail.session import saved_location
from shoptrail.sources.sinks import saved_table
from shoptrail.sources.tables import table_path
from tests.conftest import TABLES, as_multiset

CASES = {
    "retention": (customers.monthly_cohort_retention_job, customers.MONTHLY_COHORT_RETENTION_SQL),
    "together": (customers.products_bought_together_job, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "reminders": (customers.abandoned_cart_reminders_job, customers.ABANDONED_CART_REMINDERS_SQL),
    "automated": (customers.remove_automated_traffic_job, customers.AUTOMATED_VISITS_SQL),
    "lift": (campaign_analysis.campaign_product_lift_job, campaign_analysis.CAMPAIGN_PRODUCT_LIFT_SQL),
    "channels": (customers.channel_attribution_job, customers.CHANNEL_ATTRIBUTION_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES)
def test_matches_sql(spark, data_root, case, scale):
    job, sql = CASES[case]
    path = str(data_root / scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for name in [*TABLES, "visit_sources", "campaign_products"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(path, name)}'")
    expected = con.execute(sql)
    columns = [c[0] for c in expected.description]
    found = job(spark, path)
    assert found.columns == columns
    rows = found.collect()
    assert rows
    assert as_multiset(rows) == as_multiset(expected.fetchall())


def test_human_events_are_the_rest(spark, data_root):
    path = str(data_root / "sf0.001")
    automated = customers.remove_automated_traffic_job(spark, path).collect()
    human = saved_table(spark, saved_location(spark, "human_events", path), "human_events").count()
    events = spark.read.parquet(table_path(path, "visit_events")).distinct().count()
    assert sum(r.num_events for r in automated) + human == events
