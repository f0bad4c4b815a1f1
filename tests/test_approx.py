"""The approximate figures lie within their bounds of the exact ones."""

from __future__ import annotations

import bisect

import pytest

from shoptrail.plans import approx
from tests.conftest import duck_rows


@pytest.fixture(scope="module")
def path(data_root):
    return str(data_root / "sf0.01")


def test_unique_visitors(spark, path):
    exact = {m: counts for m, *counts in duck_rows(approx.EXACT_MONTHLY_UNIQUE_VISITORS_SQL, path)[1]}
    found = {m: counts for m, *counts in approx.approx_monthly_unique_visitors_job(spark, path).collect()}
    assert found.keys() == exact.keys()
    for month, counts in found.items():
        assert counts == pytest.approx(exact[month], rel=0.02)


def test_top_pages(spark, path):
    exact = {page: views for page, views, total in duck_rows(approx.EXACT_PAGE_VIEWS_SQL, path)[1]
             if views >= 0.01 * float(total)}
    assert dict(map(tuple, approx.approx_top_pages_job(spark, path).collect())) == exact


def test_visit_length_quantiles(spark, path):
    visits = duck_rows(approx.EXACT_VISIT_LENGTHS_SQL, path)[1]
    exact = {"events": sorted(v[1] for v in visits), "duration_seconds": sorted(v[2] for v in visits)}
    rows = approx.approx_visit_length_quantiles_job(spark, path).collect()
    assert len(rows) == 6
    for metric, quantile, value in rows:
        ranks = (bisect.bisect_left(exact[metric], value), bisect.bisect_right(exact[metric], value))
        low, high = (rank / len(visits) for rank in ranks)
        assert low - 0.001 <= quantile <= high + 0.001
