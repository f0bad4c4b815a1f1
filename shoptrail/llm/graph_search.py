"""Approximate nearest vectors by inner product, over pruned neighbour graphs.

The vectors are dealt into blocks, and each block becomes a directed graph. A greedy search for a
vector proposes its neighbours; of those, one is dropped if another kept one is clearly closer to
it than the vector itself is, which leaves edges in all directions. Queries then walk each block's
graph with a beam. One more coordinate gives all vectors the same length, so that the nearest one
is also the one with the largest inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.tables import corpus_table
from shoptrail.llm.vectors import (
    BLOCK_VECTORS, MIN_BLOCKS, blocks, every_nth, finite_vectors, search_blocks, stacked,
)
from shoptrail.session import checkpointed

TOP = 20
QUERY_EVERY = 20
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 64
# A candidate is dropped if a kept neighbour is this many times closer to it (squared distance).
RELAXATION = 1.44
BATCH = 512
# Queries that walk a graph together.
QUERIES = 1_000


def same_length(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with a last coordinate that brings all to the length of the longest."""
    squares = (vectors**2).sum(axis=1)
    rest = np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def beam_search(
    points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest points that a walk from ``start`` finds for each query.

    ``edges`` holds each point's neighbours, filled up with -1. Returns indexes (-1 where fewer were
    found) and squared distances, nearest first. All queries take their steps together.
    """
    n = len(queries)
    rows = np.arange(n)[:, None]
    squares = (points**2).sum(axis=1)
    own = (queries**2).sum(axis=1)[:, None]
    seen = np.zeros((n, len(points) + 1), dtype=bool)
    seen[:, start] = seen[:, -1] = True  # index -1 is no point
    beam = np.full((n, width), -1)
    far = np.full((n, width), np.inf, dtype=np.float32)
    done = np.ones((n, width), dtype=bool)
    beam[:, 0], done[:, 0] = start, False
    far[:, 0] = squares[start] + own[:, 0] - 2 * queries @ points[start]
    active = np.arange(n)
    while len(active):
        pick = np.where(done[active], np.inf, far[active]).argmin(axis=1)
        done[active, pick] = True
        near = edges[beam[active, pick]]
        new = ~seen[active[:, None], near]
        near = np.where(new, near, -1)
        seen[active[:, None], near] = True
        products = np.einsum("qd,qrd->qr", queries[active], points[near])
        reach = np.where(new, squares[near] + own[active] - 2 * products, np.inf)
        all_far = np.concatenate([far[active], reach.astype(np.float32)], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        here = rows[: len(active)]
        far[active] = all_far[here, order]
        beam[active] = np.concatenate([beam[active], near], axis=1)[here, order]
        done[active] = np.concatenate([done[active], ~new], axis=1)[here, order]
        active = active[~done[active].all(axis=1)]
    return np.where(np.isfinite(far), beam, -1), far


def pruned(
    points: np.ndarray, at: np.ndarray, near: np.ndarray, relaxation: float, degree: int
) -> np.ndarray:
    """Up to ``degree`` neighbours of each point ``at``, chosen from its row of ``near``.

    The nearest candidate is kept and rules out those it is ``relaxation`` times closer to than the
    point is; then the next nearest, and so on.
    """
    valid = (near >= 0) & (near != at[:, None])
    around = points[near]
    squares = (around**2).sum(axis=2)
    to_point = squares + (points[at] ** 2).sum(axis=1)[:, None]
    to_point -= 2 * np.einsum("qd,qrd->qr", points[at], around)
    between = squares[:, :, None] + squares[:, None, :] - 2 * around @ around.transpose(0, 2, 1)
    left = np.where(valid, to_point, np.inf)
    rows = np.arange(len(at))
    kept = np.full((len(at), degree), -1)
    for i in range(degree):
        pick = left.argmin(axis=1)
        open_rows = np.isfinite(left[rows, pick])
        if not open_rows.any():
            break
        kept[open_rows, i] = near[rows, pick][open_rows]
        left[relaxation * between[rows, pick] <= to_point] = np.inf
        left[rows, pick] = np.inf
    return kept


def build_graph(
    points: np.ndarray, degree: int = DEGREE, width: int = BUILD_BEAM
) -> tuple[np.ndarray, int]:
    """Neighbours of every point, filled up with -1, and the point where searches start."""
    n = len(points)
    random = np.random.default_rng(0)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    edges = random.integers(n, size=(n, degree))
    for relaxation in (1.0, RELAXATION):
        order = random.permutation(n)
        for low in range(0, n, BATCH):
            at = order[low : low + BATCH]
            near, _ = beam_search(points, edges, start, points[at], width)
            near = np.concatenate([near, edges[at]], axis=1)
            edges[at] = pruned(points, at, _distinct(near), relaxation, degree)
            _link_back(points, edges, at, relaxation)
    return edges, start


def _distinct(near: np.ndarray) -> np.ndarray:
    """``near`` with repeated indexes of a row replaced by -1."""
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    return near


def _link_back(points: np.ndarray, edges: np.ndarray, at: np.ndarray, relaxation: float) -> None:
    """Add the edges from the new neighbours of ``at`` back to them, and prune what overflows."""
    degree = edges.shape[1]
    ends = edges[at].ravel()
    sources = np.repeat(at, degree)[ends >= 0]
    ends = ends[ends >= 0]
    far = ((points[sources] - points[ends]) ** 2).sum(axis=1)
    order = np.lexsort((far, ends))
    ends, sources = ends[order], sources[order]
    targets, first = np.unique(ends, return_index=True)
    place = np.arange(len(ends)) - np.repeat(first, np.diff(np.append(first, len(ends))))
    back = np.full((len(targets), 2 * degree), -1)
    keep = place < 2 * degree  # the nearest ones
    back[np.searchsorted(targets, ends[keep]), place[keep]] = sources[keep]
    near = _distinct(np.concatenate([edges[targets], back], axis=1))
    for low in range(0, len(targets), BATCH):
        some = slice(low, low + BATCH)
        edges[targets[some]] = pruned(points, targets[some], near[some], relaxation, degree)


def graph_index(vectors: DataFrame, k: int = TOP) -> tuple[DataFrame, int]:
    """The graphs of all ``vectors``, kept in the shared folder, and their number.

    Equal vectors share one point; it keeps the smallest ``k + 1`` ids, which is all that a search
    for ``k`` can return. Columns: block, node (the point's number there), start (where searches
    begin), ids, embedding and near.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    points = checkpointed(
        vectors.withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= k + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    )
    n_blocks = blocks(points.count(), BLOCK_VECTORS, MIN_BLOCKS)

    def build(held: pd.DataFrame) -> pd.DataFrame:
        edges, start = build_graph(same_length(stacked(held["embedding"])))
        return held.assign(node=np.arange(len(held)), start=start, near=list(edges))

    schema = "embedding array<double>, ids array<long>, block int, node int, start int, near array<int>"
    dealt = points.withColumn("block", F.pmod(F.xxhash64("ids"), F.lit(n_blocks)).cast("int"))
    return checkpointed(dealt.groupBy("block").applyInPandas(build, schema)), n_blocks


@dataclass
class Graph:
    """One block's graph, ready to be searched."""

    vectors: np.ndarray
    points: np.ndarray  # the vectors with a component more, which makes them equally long
    edges: np.ndarray
    start: int
    ids: np.ndarray  # every point's list of ids


def search_graphs(
    index: tuple[DataFrame, int], queries: DataFrame, k: int = TOP, width: int = SEARCH_BEAM
) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``queries`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision, ties
    to the smaller vec_id. A query never finds its own vec_id. A repeated query is answered once.
    """
    points, n_blocks = index

    def prepare(held: pd.DataFrame) -> Graph:
        held = held.sort_values("node")
        vectors = stacked(held["embedding"])
        edges = stacked(held["near"])
        return Graph(vectors, same_length(vectors), edges, int(held["start"].iloc[0]), held["ids"].to_numpy())

    def search(graph: Graph, asked: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        for i in range(0, len(asked), QUERIES):
            some = asked.iloc[i : i + QUERIES]
            wanted = stacked(some["embedding"])
            walkers = np.column_stack([wanted, np.zeros(len(wanted))]).astype(np.float32)
            beams, _ = beam_search(graph.points, graph.edges, graph.start, walkers, max(width, k + 1))
            for query_id, query, beam in zip(some["vec_id"], wanted, beams, strict=True):
                beam = beam[beam >= 0]
                scores = graph.vectors[beam] @ query
                best = sorted(
                    (-score, vec_id)
                    for score, node in zip(scores.tolist(), beam, strict=True)
                    for vec_id in graph.ids[node]
                    if vec_id != query_id
                )[:k]
                found["query_id"] += [query_id] * len(best)
                found["vec_id"] += [vec_id for _, vec_id in best]
                found["score"] += [-score for score, _ in best]
        return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    # Points get an id beside their list of ids, because ids next to nulls would be read as floats.
    held = points.withColumn("vec_id", F.get("ids", F.lit(0)))
    asked = queries.dropDuplicates(["vec_id"])
    return search_blocks(held, n_blocks, asked, prepare, search, k, "double")


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """``search_graphs`` over an index of ``table`` (vec_id, embedding).

    Null ids and vectors that are null, zero, of another length than most, or hold a null or
    non-finite component take no part on either side.
    """
    vectors = finite_vectors(table, allow_zero=False)
    return search_graphs(graph_index(vectors, k), finite_vectors(queries, allow_zero=False), k)


def nearest_vectors_job(spark: SparkSession, path: str) -> DataFrame:
    """The 20 nearest vectors for every 20th of all embeddings."""
    table = corpus_table(spark, path, "embeddings")
    return nearest_vectors(table, table.where(every_nth(QUERY_EVERY)))
