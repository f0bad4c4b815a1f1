"""Groups of nearly parallel vectors, found without comparing all of them.

Vectors meet in buckets: each of several tables cuts space by random planes, and there are as many
tables as it takes for two vectors at the least cosine to share a bucket with the wanted probability.
Within a bucket, binary codes decide which pairs are worth a look. A code holds the signs of a randomly
rotated vector, and a correction factor kept beside it makes the inner product with another rotated
vector an unbiased estimate whose error has a known bound. Only pairs that may reach the least cosine
within that bound are computed from the vectors themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.tables import corpus_table
from shoptrail.llm.vectors import finite_vectors, stacked
from shoptrail.operators.components import connected_components
from shoptrail.session import checkpointed

MIN_COSINE = 0.9
# Share of the pairs at exactly the least cosine that must meet; closer pairs are missed less often.
RECALL = 0.99
# Vectors in a bucket on average, at most. Buckets twice as large are compared in parts of this size.
BUCKET = 2_000
# Standard errors of the estimate that a pair is given the benefit of.
CONFIDENCE = 4.0
# Vectors compared with a whole bucket at once.
SLICE = 256
SEED = 17


def tables_and_planes(vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """How many tables, of how many planes each, ``vectors`` need."""
    planes = max(0, math.ceil(math.log2(max(vectors, 1) / BUCKET)))
    together = (1 - math.acos(min_cosine) / math.pi) ** planes
    return (1 if planes == 0 else math.ceil(math.log(1 - recall) / math.log(1 - together))), planes


def random_rotation(size: int) -> np.ndarray:
    rotation, _ = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))
    return rotation


def units(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that no square over- or underflows.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def binary_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signs of rotated unit vectors, packed, and the correction factor of each code: the inner
    product of the vector with the unit vector in the direction of its signs."""
    return np.packbits(rotated >= 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])


def estimates(rotated: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of ``rotated`` unit vectors with the vectors behind ``codes``, and the
    standard error for each code."""
    size = rotated.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    found = rotated.astype(np.float32) @ (signs / (math.sqrt(size) * factors[:, None])).T.astype(np.float32)
    return found, np.sqrt(np.maximum(1 - factors**2, 0) / max(size - 1, 1)) / factors


def linked_pairs(
    vectors: np.ndarray,
    codes: np.ndarray,
    factors: np.ndarray,
    min_cosine: float,
    side: np.ndarray | None = None,
) -> np.ndarray:
    """Pairs of rows (first < second) whose cosine is at least ``min_cosine``; given the ``side`` of
    each row, only pairs across."""
    unit = units(vectors)
    rotated = unit @ random_rotation(vectors.shape[1])
    pairs = [np.zeros((0, 2), dtype=np.int64)]
    for at in range(0, len(vectors), SLICE):
        found, error = estimates(rotated[at : at + SLICE], codes, factors)
        rows, columns = np.nonzero(found >= min_cosine - CONFIDENCE * error)
        rows += at
        wanted = (rows < columns) & (True if side is None else side[rows] != side[columns])
        rows, columns = rows[wanted], columns[wanted]
        exact = np.concatenate(
            [np.zeros(0)]
            + [
                np.einsum("ij,ij->i", unit[rows[i : i + 100_000]], unit[columns[i : i + 100_000]])
                for i in range(0, len(rows), 100_000)
            ]
        )
        pairs.append(np.column_stack([rows, columns])[exact >= min_cosine])
    return np.concatenate(pairs)


def lowest_connected(pairs: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows the first row that it is connected with by ``pairs``."""
    lowest = np.arange(size)
    while True:
        low = np.minimum(lowest[pairs[:, 0]], lowest[pairs[:, 1]])
        new = lowest.copy()
        np.minimum.at(new, pairs[:, 0], low)
        np.minimum.at(new, pairs[:, 1], low)
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def _in_tables(vectors: DataFrame, n_tables: int, n_planes: int) -> DataFrame:
    """``vectors`` with their code, its factor, and the bucket that they fall into in each table."""

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            unit = units(stacked(frame["embedding"]))
            size = unit.shape[1]
            planes = np.random.default_rng(SEED + 1).normal(size=(size, n_tables * n_planes))
            above = (unit @ planes >= 0).reshape(len(unit), n_tables, n_planes)
            codes, factors = binary_codes(unit @ random_rotation(size))
            frame["code"] = [code.tobytes() for code in codes]
            frame["factor"] = factors
            frame["buckets"] = [*(above @ (1 << np.arange(n_planes, dtype=np.int64)))]
            yield frame

    schema = "vec_id long, copies long, embedding array<double>, code binary, factor double, buckets array<long>"
    return vectors.select("vec_id", "copies", "embedding").mapInPandas(placed, schema)


def near_links(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Links between different ``vectors`` (vec_id, copies, embedding), summed up where they are found.

    Returns rows (vec_id, near_id, links): vec_id is connected with near_id, and has ``links`` further
    links, counting each linked vector as often as it has ``copies``. A pair counts only in the first
    table in which it meets, so a vector's links can be added up. No list of pairs leaves a task.
    """
    n_tables, n_planes = tables_and_planes(vectors.count(), min_cosine, recall)
    held = checkpointed(_in_tables(vectors, n_tables, n_planes))
    placed = held.select("*", F.posexplode("buckets").alias("turn", "bucket"))
    large = (
        placed.groupBy("turn", "bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 2 * BUCKET)
    )
    n_parts = F.coalesce(F.ceil(F.col("size") / BUCKET), F.lit(1))
    parts = (
        placed.join(large, ["turn", "bucket"], "left")
        .withColumn("n_parts", n_parts)
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("n_parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("size", "n_parts", "other", "bucket")
        .withColumn("bucket", F.element_at("buckets", F.col("turn") + 1))
    )

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id", ignore_index=True)
        codes = np.stack([np.frombuffer(code, dtype=np.uint8) for code in frame["code"]])
        within = frame["low"].iloc[0] == frame["high"].iloc[0]
        side = None if within else (frame["part"] == frame["high"]).to_numpy()
        pairs = linked_pairs(
            stacked(frame["embedding"]), codes, frame["factor"].to_numpy(), min_cosine, side
        )
        before = stacked(frame["buckets"])[:, : frame["turn"].iloc[0]]
        first = np.array([], dtype=bool)
        if len(pairs):
            first = np.concatenate(
                [~(before[some[:, 0]] == before[some[:, 1]]).any(axis=1)
                 for some in np.array_split(pairs, len(pairs) // 100_000 + 1)]
            )
        copies, links = frame["copies"].to_numpy(), np.zeros(len(frame), dtype=np.int64)
        np.add.at(links, pairs[first, 0], copies[pairs[first, 1]])
        np.add.at(links, pairs[first, 1], copies[pairs[first, 0]])
        ids = frame["vec_id"].to_numpy()
        found = pd.DataFrame(
            {"vec_id": ids, "near_id": ids[lowest_connected(pairs, len(frame))], "links": links}
        )
        return found[np.isin(np.arange(len(frame)), pairs)]

    return parts.groupBy("turn", "bucket", "low", "high").applyInPandas(
        compared, "vec_id long, near_id long, links long"
    )


def near_vector_groups(
    table: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL
) -> DataFrame:
    """Group the vectors of ``table`` (vec_id, embedding) that are linked by a high cosine.

    Returns a row per vec_id: n_links (other vectors with a cosine of ``min_cosine`` or more),
    component_id (the smallest vec_id that can be reached over links) and kept (whether that is the
    vector itself). Equal vectors are linked and compared only once. Vectors that are null, zero, of
    another length than most or hold a null or non-finite component link with nothing. Of rows with
    the same vec_id one counts; rows without one are left out, and other columns are ignored.
    """
    one_each = finite_vectors(table, allow_zero=False).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    same = ["same_1", "same_2"]
    vectors = checkpointed(
        one_each.select("vec_id", "embedding", F.xxhash64("embedding").alias("same_1"),
                        F.xxhash64("embedding", F.lit(SEED)).alias("same_2"))
    )
    copies = checkpointed(
        vectors.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    different = vectors.join(copies.select(F.col("first_id").alias("vec_id"), "copies"), "vec_id")
    links = checkpointed(near_links(different, min_cosine, recall))
    edges = links.where("vec_id != near_id").select(F.col("vec_id").alias("a"), F.col("near_id").alias("b"))
    labels = checkpointed(connected_components(edges))
    smallest = labels.groupBy("label").agg(F.min("node").alias("component_id"))
    groups = labels.join(smallest, "label").select(F.col("node").alias("first_id"), "component_id")
    counted = links.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    known = copies.join(groups, "first_id", "left").join(counted, "first_id", "left").select(
        *same,
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    ids = table.select(F.col("vec_id").cast("long").alias("vec_id")).where("vec_id IS NOT NULL").distinct()
    found = vectors.select("vec_id", *same).join(known, same).drop(*same)
    component = F.coalesce("component_id", "vec_id")
    return ids.join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_vector_groups_job(spark: SparkSession, path: str) -> DataFrame:
    """Groups of nearly parallel vectors among all embeddings."""
    return near_vector_groups(corpus_table(spark, path, "embeddings"))
