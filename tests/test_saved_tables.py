"""Saved tables replace those of earlier runs for readers, and a failed run changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoptrail.plans import funnel, reports
from shoptrail.sources.sinks import materialize, save_tables, saved_table
from tests.conftest import as_multiset, duck_rows
from tests.edge_fixture import edge_clickstream


def test_materialize_never_touches_an_existing_table(spark, tmp_path):
    location = str(tmp_path / "table")
    assert materialize(spark.range(3), location).count() == 3
    with pytest.raises(Exception, match="(?i)exists"):
        materialize(spark.range(5), location)
    assert spark.read.parquet(location).count() == 3


def test_newest_complete_run_is_read(spark, tmp_path):
    root = str(tmp_path)
    save_tables({"a": spark.range(3), "b": spark.range(4)}, root)
    broken = spark.range(1).select(F.raise_error(F.lit("made up for the test")).alias("id"))
    with pytest.raises(Exception, match="made up"):
        save_tables({"a": spark.range(9), "b": broken}, root)
    assert [saved_table(spark, root, t).count() for t in "ab"] == [3, 4]
    save_tables({"a": spark.range(0), "b": spark.range(6)}, root)
    assert [saved_table(spark, root, t).count() for t in "ab"] == [0, 6]


def test_analyses_read_the_refreshed_tables(spark, tmp_path):
    cs, root = edge_clickstream(spark), str(tmp_path)
    first = reports.refresh_analysis_tables(cs, root).collect()
    assert sorted(first) == sorted(reports.refresh_analysis_tables(cs, root).collect())
    stats = saved_table(spark, root, "product_stats")
    assert funnel.top_product(cs, stats).collect() == funnel.top_product(cs).collect()
    for row in first:
        expected = reports.ANALYSIS_TABLES[row.table_name](cs)
        saved = saved_table(spark, root, row.table_name)
        assert saved.dtypes == expected.dtypes
        assert as_multiset(saved.collect()) == as_multiset(expected.collect())


def test_refresh_matches_sql(spark, data_root):
    path = str(data_root / "sf0.001")
    _, expected = duck_rows(reports.REFRESH_ANALYSIS_TABLES_SQL, path=path)
    assert as_multiset(reports.refresh_analysis_tables_job(spark, path).collect()) == as_multiset(expected)
