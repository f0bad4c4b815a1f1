"""Every exact analysis equals its plain-SQL statement (run by DuckDB) on the shared tables,
and has the declared column names and types."""

from __future__ import annotations

import pytest

from shoptrail.sources import load_clickstream
from tests.cases import EXACT_CASES, schema_text
from tests.conftest import as_multiset, duck_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request, spark, data_root):
    folder = data_root / request.param
    if not folder.exists():
        folder = data_root.parent / request.param
    if not folder.exists():
        pytest.skip(f"no {request.param} tables")
    return str(folder), load_clickstream(spark, str(folder))


@pytest.mark.parametrize("name,analysis,sql,schema", EXACT_CASES, ids=[c[0] for c in EXACT_CASES])
def test_matches_sql(scale, name, analysis, sql, schema):
    path, cs = scale
    df = analysis(cs)
    assert schema_text(df) == schema
    columns, expected = duck_rows(sql, path=path)
    assert columns == df.columns
    assert as_multiset(df.collect()) == as_multiset(expected)
