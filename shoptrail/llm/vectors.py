"""Searching a query set against all vectors of a table, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors are split into blocks of at most about this many, and into MIN_BLOCKS at least.
BLOCK_VECTORS = 50_000
MIN_BLOCKS = 16


def finite_vectors(table: DataFrame, allow_zero: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """vec_id, embedding (array<double>) and the columns ``keep`` of the rows of ``table`` that can be
    searched.

    Leaves out null ids, null and empty vectors, vectors with a null or non-finite component, those
    of another length than most, and (unless allowed) those that are zero throughout.
    """
    vectors = table.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        *keep,
    )
    usable = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    if not allow_zero:
        usable = usable & F.exists("embedding", lambda x: x != 0)
    lengths = (
        vectors.where(usable & (F.size("embedding") > 0))
        .groupBy(F.size("embedding").alias("n"))
        .count()
        .orderBy(F.desc("count"), "n")
        .first()
    )
    return vectors.where(usable & (F.size("embedding") == (lengths["n"] if lengths else 0)))


def blocks(rows: int, size: int, least: int = 1) -> int:
    return max(least, -(-rows // size))


def stacked(column: pd.Series) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 0))


def stack_columns(column: pd.Series, width: int, missing: int) -> np.ndarray:
    """A column of lists of at most ``width`` whole numbers as a matrix, filled up with ``missing``."""
    filled = np.full((len(column), width), missing, dtype=np.int64)
    for row, values in zip(filled, column, strict=True):
        row[: len(values)] = values
    return filled


def search_blocks(
    candidates: DataFrame,
    n_blocks: int,
    queries: DataFrame,
    prepare: Callable[[pd.DataFrame], object],
    search: Callable[[object, pd.DataFrame], pd.DataFrame],
    k: int,
    score_type: str,
) -> DataFrame:
    """The ``k`` best candidates of every query, by score and then by smaller vec_id.

    ``search`` returns the best of one block for a batch of queries, as query_id, vec_id and score (see
    :func:`stream_blocks`). Only those few rows per query are ranked again over all blocks.
    """
    schema = f"query_id long, vec_id long, score {score_type}"
    best = stream_blocks(candidates, n_blocks, queries, prepare, search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def stream_blocks(
    candidates: DataFrame,
    n_blocks: int,
    queries: DataFrame,
    prepare: Callable[[pd.DataFrame], object],
    search: Callable[[object, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """What ``search`` returns for all ``queries`` in every block of ``candidates``.

    Candidates are dealt into ``n_blocks``, or lie in those that their column block names, and stay
    there; only queries are copied, once to each block.
    A task holds one block at a time, made ready by ``prepare``, and takes the queries in batches, so
    their number doesn't matter to its memory. ``queries`` may have more columns than ``candidates``.
    """
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    held = candidates if "block" in candidates.columns else candidates.withColumn("block", block)
    held = held.withColumn("asked", F.lit(False))
    asked = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).withColumn(
        "asked", F.lit(True)
    )

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, rows, ready = None, [], None
        for frame in frames:
            for (number, question), part in frame.groupby(["block", "asked"]):
                if number != current:
                    current, rows, ready = number, [], None
                if not question:
                    rows.append(part)
                elif rows or ready is not None:
                    if ready is None:
                        ready, rows = prepare(pd.concat(rows, ignore_index=True)), []
                    yield search(ready, part.reset_index(drop=True))

    return (
        held.unionByName(asked, allowMissingColumns=True)
        .repartition(n_blocks, "block")
        .sortWithinPartitions("block", "asked")
        .mapInPandas(searched, schema)
    )


def every_nth(every: int) -> Column:
    """Rows whose vec_id is divisible by ``every``."""
    return F.col("vec_id") % every == 0
