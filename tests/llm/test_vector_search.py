"""Vector searches against brute force, on random vectors with copies, ties and unusable rows."""

from __future__ import annotations

import numpy as np
import pytest

from shoptrail.llm import graph_search, top_products


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(0)
    made = random.normal(size=(900, 12)) * random.uniform(0.5, 1.5, size=(900, 1))
    made[300:600] = made[0]  # many equal vectors
    return made


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [float("nan")] * 12), (1040, [1.0]), (None, [1.0] * 12), (1060, [])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def expected(vectors, every, k):
    for i in range(0, len(vectors), every):
        scores = (vectors * vectors[i]).sum(axis=1)
        order = [j for j in np.lexsort((np.arange(len(vectors)), -scores)) if j != i][:k]
        yield from ((i, rank + 1, int(j), scores[j]) for rank, j in enumerate(order))


def test_top_products_are_exact(table, vectors):
    rows = top_products.search_top_products(table, table.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, rows)) == sorted(expected(np.floor(256 * vectors), 50, 5))


def test_graph_search_recall(table, vectors):
    rows = graph_search.nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    found = {(r.query_id, r.vec_id) for r in rows}
    wanted = {(q, v) for q, _, v, _ in expected(vectors, 20, 20)}
    assert len(rows) == len(wanted)
    assert len(found & wanted) >= 0.95 * len(wanted)


def test_graph_search_recall_in_a_block_much_larger_than_the_beam(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "MIN_BLOCKS", 1)
    made = np.random.default_rng(1).normal(size=(4000, 16))
    big = 2**60  # ids that a double can't hold exactly
    table = spark.createDataFrame([(big + i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    rows = graph_search.nearest_vectors(table, table.where(f"(vec_id - {big}) % 20 = 0")).collect()
    found = {(r.query_id - big, r.vec_id - big) for r in rows}
    wanted = {(q, v) for q, _, v, _ in expected(made, 20, 20)}
    assert len(rows) == len(wanted)
    assert len(found & wanted) >= 0.9 * len(wanted)


def test_empty_table(table):
    none = table.limit(0)
    assert top_products.search_top_products(none, none).count() == 0
    assert graph_search.nearest_vectors(none, none).count() == 0
