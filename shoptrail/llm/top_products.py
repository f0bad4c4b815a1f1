"""Exact top-k search by inner product, without computing most of the products.

Vectors are taken by descending length. By Cauchy-Schwarz no product exceeds the product of the
lengths, so a query is finished once that bound falls below its k-th best score. Before that, a
rotation moves most of the vectors' weight into the first coordinates: their partial product, plus
the bound for what remains, rules most vectors out, and only the rest are computed in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.tables import corpus_table
from shoptrail.llm.vectors import (
    BLOCK_VECTORS, MIN_BLOCKS, blocks, every_nth, finite_vectors, search_blocks, stacked,
)

SCALE = 256
TOP = 5
QUERY_EVERY = 50
# Vectors looked at together at first; doubled up to the last figure as the bounds get tighter.
FIRST_STEP, LAST_STEP = 64, 4096
# Queries answered at once, and products computed in full at once.
QUERIES = 1_000
SLICE = 100_000


@dataclass
class SortedVectors:
    """Vectors by descending length, with what the bounds need: the rotation's strongest directions,
    the vectors' parts along them, and the length of the rest."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    rotation: np.ndarray
    near: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> SortedVectors:
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -lengths))
        vectors, lengths = vectors[order], lengths[order]
        _, directions = np.linalg.eigh(vectors.T @ vectors)
        rotation = directions[:, ::-1][:, : max(1, vectors.shape[1] // 4)]  # strongest first
        near = vectors @ rotation
        rest = np.sqrt(np.maximum(lengths**2 - (near**2).sum(axis=1), 0))
        return cls(ids[order], vectors, lengths, rotation, near, rest)


def top_products(query_ids: np.ndarray, queries: np.ndarray, held: SortedVectors, k: int) -> pd.DataFrame:
    """The ``k`` largest products of each query with the vectors ``held``, ties to the smaller id.

    Components are whole numbers, held as doubles. A vector with the query's own id is left out.
    """
    ids, vectors, lengths, near, rest = held.ids, held.vectors, held.lengths, held.near, held.rest
    near_queries = queries @ held.rotation
    query_lengths = np.linalg.norm(queries, axis=1)
    rest_queries = np.sqrt(np.maximum(query_lengths**2 - (near_queries**2).sum(axis=1), 0))

    floor = np.full(len(queries), -np.inf)  # each query's k-th best score so far
    best = np.zeros((0, 3), dtype=np.int64)  # query row, id, score
    at, step = 0, FIRST_STEP
    while at < len(ids):
        some = slice(at, at + step)
        # Rounding errors are far below half a unit, and scores are whole numbers.
        open_rows = np.flatnonzero(query_lengths * lengths[at] + 0.5 >= floor)
        if not len(open_rows):
            break
        bound = near_queries[open_rows] @ near[some].T
        bound += np.outer(rest_queries[open_rows], rest[some])
        rows, columns = np.nonzero(bound + 0.5 >= floor[open_rows, None])
        rows, columns = open_rows[rows], columns + at
        other = query_ids[rows] != ids[columns]
        rows, columns = rows[other], columns[other]
        scores = [
            np.einsum("ij,ij->i", queries[rows[i : i + SLICE]], vectors[columns[i : i + SLICE]])
            for i in range(0, len(rows), SLICE)
        ]
        if scores:
            found = np.column_stack([rows, ids[columns], np.concatenate(scores).astype(np.int64)])
            best = np.concatenate([best, found])
            best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
            starts = np.searchsorted(best[:, 0], best[:, 0])
            rank = np.arange(len(best)) - starts
            best, rank = best[rank < k], rank[rank < k]
            last = best[rank == k - 1]
            floor[last[:, 0]] = last[:, 2]
        at, step = at + step, min(2 * step, LAST_STEP)
    return pd.DataFrame({"query_id": query_ids[best[:, 0]], "vec_id": best[:, 1], "score": best[:, 2]})


def search_top_products(table: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` vectors of ``table`` with the largest products for each row of ``queries``.

    Both have vec_id and embedding. Components x become floor(256 * x), so scores are exact. Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id; fewer rows if there are
    fewer other vectors. Null ids and vectors that are null, of another length than most, or hold a
    null or non-finite component take no part; a repeated query is answered once.
    """
    vectors = finite_vectors(table)
    n_blocks = blocks(vectors.count(), BLOCK_VECTORS, MIN_BLOCKS)

    def prepare(rows: pd.DataFrame) -> SortedVectors:
        return SortedVectors.of(rows["vec_id"].to_numpy(), np.floor(SCALE * stacked(rows["embedding"])))

    def search(held: SortedVectors, asked: pd.DataFrame) -> pd.DataFrame:
        wanted = np.floor(SCALE * stacked(asked["embedding"]))
        parts = [
            top_products(asked["vec_id"].to_numpy()[i : i + QUERIES], wanted[i : i + QUERIES], held, k)
            for i in range(0, len(asked), QUERIES)
        ]
        return pd.concat(parts)

    asked = finite_vectors(queries).dropDuplicates(["vec_id"])
    return search_blocks(vectors, n_blocks, asked, prepare, search, k, "long")


def search_top_products_job(spark: SparkSession, path: str) -> DataFrame:
    """The 5 best vectors for every 50th of all embeddings."""
    table = corpus_table(spark, path, "embeddings")
    return search_top_products(table, table.where(every_nth(QUERY_EVERY)))
