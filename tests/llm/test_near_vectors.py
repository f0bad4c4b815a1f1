"""Near-vector groups and hard negatives against brute force, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from shoptrail.llm import hard_negatives, near_vectors

SCHEMA = "vec_id long, label int, embedding array<double>, bucket int, links string, copies string"


def frame(spark, rows):
    """A table with columns whose names could clash with working columns."""
    return spark.createDataFrame([(*row, 1, "x", "y") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Invented vectors: scattered ones, a chain of neighbours, a dense group, and equal ones."""
    random = np.random.default_rng(1)
    made = random.normal(size=(1200, 16))
    turn = np.linspace(0, 3, 100)
    made[100:200] = np.column_stack([np.cos(turn), np.sin(turn), np.zeros((100, 14))])
    made[300:600] = made[0] + random.normal(size=(300, 16)) * 0.3
    made[700:900] = made[1] * random.choice([1.0, 2.5], size=(200, 1))
    return made


UNUSABLE = [(2000, 1, None), (2100, 1, [0.0] * 16), (2200, 1, [float("nan")] * 16), (2300, 1, [1.0]),
            (2400, 1, [None] * 16), (2500, 1, []), (None, 1, [1.0] * 16)]


@pytest.mark.parametrize("bucket", [40, 2000])  # small buckets, so that large groups are split
def test_groups_match_brute_force(spark, vectors, monkeypatch, bucket):
    monkeypatch.setattr(near_vectors, "BUCKET", bucket)
    rows = [(i, 0, v.tolist()) for i, v in enumerate(vectors)]
    found = near_vectors.near_vector_groups(frame(spark, rows + rows[:50] + UNUSABLE)).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= near_vectors.MIN_COSINE
    group = np.arange(len(unit))
    while (new := np.where(linked, group, len(unit)).min(axis=1)).tolist() != group.tolist():
        group = new
    got = {r.vec_id: r for r in found}
    assert len(found) == len(got) == len(unit) + len(UNUSABLE) - 1
    for vec_id in range(2000, 2600, 100):
        assert (got[vec_id].n_links, got[vec_id].component_id, got[vec_id].kept) == (0, vec_id, True)
    links = np.array([got[i].n_links for i in range(len(unit))])
    wanted = linked.sum(axis=1) - 1
    assert (links <= wanted).all()
    assert links.sum() >= (1 if bucket == 2000 else 0.97) * wanted.sum()
    assert np.mean([got[i].component_id == group[i] for i in range(len(unit))]) >= (1 if bucket == 2000 else 0.97)
    assert all(r.kept == (r.component_id == r.vec_id) for r in found)


def test_estimates_are_unbiased_and_within_their_bound():
    random = np.random.default_rng(4)
    unit = near_vectors.units(random.normal(size=(400, 64)))
    rotated = unit @ near_vectors.random_rotation(64)
    found, error = near_vectors.estimates(rotated, *near_vectors.binary_codes(rotated))
    off = found - unit @ unit.T
    np.fill_diagonal(off, 0)
    assert abs(off.mean()) < 0.002
    assert (np.abs(off) <= near_vectors.CONFIDENCE * error).mean() > 0.999


def mined_one_by_one(ids, labels, vectors):
    whole = np.floor(hard_negatives.SCALE * vectors).astype(int)
    for i in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            fitting = [n for n in order if labels[n] != labels[i]
                       and 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]]
            yield from ((ids[i], ids[p], k + 1, ids[n], scores[p], scores[n]) for k, n in enumerate(fitting[:10]))


def test_hard_negatives_match_brute_force(spark, vectors):
    labels = np.random.default_rng(2).integers(0, 4, size=len(vectors))
    labels[[200, 400]] = [77, 78]  # anchors without positives
    labels[[500, 501]] = 79  # one positive only
    rows = [(i, int(x), v.tolist()) for i, (x, v) in enumerate(zip(labels, vectors, strict=True))]
    unusable = [row for row in UNUSABLE if row[0] != 2100]  # a vector of zeros has scores too
    table = frame(spark, rows + rows[:30] + unusable + [(3000, None, [1.0] * 16)])
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 100 = 0")).collect()
    wanted = [*mined_one_by_one(np.arange(len(vectors)), labels, vectors)]
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert len(wanted) > 100


def test_empty_tables(spark):
    none = frame(spark, [])
    assert near_vectors.near_vector_groups(none).count() == 0
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0
    assert near_vectors.near_vector_groups(frame(spark, UNUSABLE)).count() == len(UNUSABLE) - 1
