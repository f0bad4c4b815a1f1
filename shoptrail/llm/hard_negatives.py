"""Hard negatives: rows of another label that are near an anchor, but not too near.

For each anchor and each of its nearest rows of the same label, the negatives are the best rows whose
score lies in a window below that positive's score. They come from threshold joins. Each block of rows
has an index of their vectors by bands of dimensions, which leaves out a vector's lightest bands as
long as these alone can't reach the threshold. Products are summed up over the indexed bands, rows whose
rest can't make up for what is missing are dropped, and the threshold falls until every window is full.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.vectors import MIN_BLOCKS, blocks, finite_vectors, stack_columns, stacked, stream_blocks
from shoptrail.session import checkpointed

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score in percent of the positive's.
WINDOW = (30, 90)
BLOCK_ROWS = 50_000
BAND = 8
# Thresholds as shares of the longest vector of a block; the last one lets everything through.
THRESHOLDS = (0.8, 0.6, 0.4, 0.25, -np.inf)
# Scores held at once.
SCORES = 2_000_000


@dataclass
class Level:
    """The postings for one threshold: rows by their first indexed band, and for each band the
    components of all rows indexed there, which are the first ones in that order."""

    order: np.ndarray
    first_band: np.ndarray
    rest: np.ndarray  # length of each row's part that isn't indexed
    postings: list[np.ndarray]


@dataclass
class BandIndex:
    """Vectors of whole numbers with their ids and labels, searchable by threshold."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: dict[float, Level] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.columns = np.argsort((self.vectors**2).sum(axis=0), kind="stable")  # lightest first
        self.vectors = self.vectors[:, self.columns]
        self.bands = [slice(i, i + BAND) for i in range(0, self.vectors.shape[1], BAND)]
        squares = np.column_stack([(self.vectors[:, band] ** 2).sum(axis=1) for band in self.bands])
        self.lengths = np.sqrt(np.column_stack([np.zeros(len(squares)), squares.cumsum(axis=1)]))
        self.longest = float(self.lengths[:, -1].max(initial=0))

    def level(self, share: float) -> Level:
        if share not in self.levels:
            reached = self.lengths[:, 1:] >= share * self.longest
            first = np.where(reached.any(axis=1), reached.argmax(axis=1), len(self.bands))
            order = np.argsort(first, kind="stable")
            order = order[first[order] < len(self.bands)]
            first = first[order]
            postings = [
                self.vectors[order[: np.searchsorted(first, i, "right")], band]
                for i, band in enumerate(self.bands)
            ]
            self.levels[share] = Level(order, first, self.lengths[order, first], postings)
        return self.levels[share]

    def above(
        self, queries: np.ndarray, labels: np.ndarray, same_label: bool, share: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, own row and product of all pairs whose product reaches ``share`` of the query's
        length times the longest vector's, and whose labels are the same or not."""
        level = self.level(share)
        products = np.zeros((len(queries), len(level.order)))
        for band, postings in zip(self.bands, level.postings, strict=True):
            products[:, : len(postings)] += queries[:, band] @ postings.T
        squares = np.column_stack([(queries[:, band] ** 2).sum(axis=1) for band in self.bands])
        lengths = np.sqrt(np.column_stack([np.zeros(len(queries)), squares.cumsum(axis=1)]))
        # Products are whole numbers, and rounding errors of the bounds are far below half of one.
        floor = share * self.longest * lengths[:, -1] - 0.5 if share > 0 else np.full(len(queries), -np.inf)
        possible = products + lengths[:, level.first_band] * level.rest >= floor[:, None]
        possible &= (labels[:, None] == self.labels[level.order]) == same_label
        rows, places = np.nonzero(possible)
        found, own = products[rows, places], level.order[places]
        for i, band in enumerate(self.bands):
            left_out = np.flatnonzero(level.first_band[places] > i)
            for some in np.array_split(left_out, len(left_out) // 100_000 + 1):
                found[some] += np.einsum("ij,ij->i", queries[rows[some], band], self.vectors[own[some], band])
        reached = found >= floor[rows]
        return rows[reached], own[reached], found[reached]


def best_in_windows(
    index: BandIndex,
    ids: np.ndarray,
    labels: np.ndarray,
    queries: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    same_label: bool,
    k: int,
) -> np.ndarray:
    """For each query and each of its windows ``low`` to ``high``, the ``k`` best rows in it.

    Returns rows (query, window, vec_id, score) of whole numbers, ties going to the smaller vec_id. A
    query's own row is left out.
    """
    queries = queries[:, index.columns]
    lengths = np.linalg.norm(queries, axis=1)
    found = [np.zeros((0, 4), dtype=np.int64)]
    step = max(1, SCORES // max(len(index.ids), 1))
    for at in range(0, len(ids), step):
        open_rows = np.arange(at, min(at + step, len(ids)))
        for share in THRESHOLDS:
            rows, own, scores = index.above(queries[open_rows], labels[open_rows], same_label, share)
            rows = open_rows[rows]
            other = ids[rows] != index.ids[own]
            rows, near, scores = rows[other], index.ids[own[other]], scores[other]
            order = np.lexsort((near, -scores, rows))
            rows, near, scores = rows[order], near[order], scores[order]
            threshold = share * index.longest * lengths if share > 0 else np.full(len(ids), -np.inf)
            full = np.ones(len(ids), dtype=bool)
            best = []
            for window in range(low.shape[1]):
                inside = np.flatnonzero((scores >= low[rows, window]) & (scores <= high[rows, window]))
                counts = np.bincount(rows[inside], minlength=len(ids))
                rank = np.arange(len(inside)) - (counts.cumsum() - counts)[rows[inside]]
                inside = inside[rank < k]
                best.append(
                    np.column_stack(
                        [rows[inside], np.full(len(inside), window), near[inside], scores[inside].astype(np.int64)]
                    )
                )
                full &= (counts >= k) | (threshold <= low[:, window]) | (low[:, window] > high[:, window])
            best = np.concatenate(best)
            found.append(best[full[best[:, 0]]])
            open_rows = open_rows[~full[open_rows]]
            if not len(open_rows):
                break
    return np.concatenate(found)


def _index_of(frame: pd.DataFrame) -> BandIndex:
    vectors = np.floor(SCALE * stacked(frame["embedding"]))
    return BandIndex(frame["vec_id"].to_numpy(), frame["label"].to_numpy(), vectors)


def _nearest_of_label(rows: DataFrame, anchors: DataFrame, n_blocks: int, k: int) -> DataFrame:
    """The ``k`` best other rows of each anchor's label: vec_id (the anchor's), positive_id, score."""

    def search(index: BandIndex, asked: pd.DataFrame) -> pd.DataFrame:
        ids, everything = asked["vec_id"].to_numpy(), np.full((len(asked), 1), np.inf)
        queries = np.floor(SCALE * stacked(asked["embedding"]))
        labels = asked["label"].to_numpy()
        best = best_in_windows(index, ids, labels, queries, -everything, everything, True, k)
        return pd.DataFrame({"vec_id": ids[best[:, 0]], "positive_id": best[:, 2], "score": best[:, 3]})

    found = stream_blocks(rows, n_blocks, anchors, _index_of, search, "vec_id long, positive_id long, score long")
    order = Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def mine_hard_negatives(
    table: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """Hard negatives in ``table`` (vec_id, label, embedding) for each of the ``anchors`` (vec_id).

    Scores are inner products of floor(256 * x) over all components x, so they are exact. An anchor's
    positives are its ``positives`` best other rows with its label. For each of them this returns the
    ``negatives`` best rows of other labels that score between the two percentages ``window`` of the
    positive's score: anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Ties go to the smaller vec_id; there are fewer rows where fewer exist.

    Rows with a null id, label or vector, a null or non-finite component, or another vector length than
    most take no part, nor do anchors that aren't such rows of ``table``. Of rows with the same vec_id
    one counts. Other columns are ignored.
    """
    label = F.col("label").cast("long").alias("label")
    usable = finite_vectors(table.where(F.col("label").isNotNull()), keep=[label])
    rows = checkpointed(
        usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    )
    asked = checkpointed(rows.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi"))
    n_blocks = blocks(rows.count(), BLOCK_ROWS, MIN_BLOCKS)
    nearest = (
        _nearest_of_label(rows, asked, n_blocks, positives)
        .groupBy("vec_id")
        .agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("score").alias("scores"))
    )
    low, high = window

    def search(index: BandIndex, part: pd.DataFrame) -> pd.DataFrame:
        ids = part["vec_id"].to_numpy()
        # Missing positives get a window that nothing fits in.
        scores = stack_columns(part["scores"], positives, 0)
        missing = stack_columns(part["positive_ids"].map(np.ones_like), positives, 0) == 0
        bottom = np.where(missing, 1.0, -(-low * scores // 100))
        top = np.where(missing, 0.0, high * scores // 100)
        queries = np.floor(SCALE * stacked(part["embedding"]))
        best = best_in_windows(index, ids, part["label"].to_numpy(), queries, bottom, top, False, negatives)
        row, place = best[:, 0], best[:, 1]
        return pd.DataFrame(
            {
                "anchor_id": ids[row],
                "positive_id": stack_columns(part["positive_ids"], positives, 0)[row, place],
                "negative_id": best[:, 2],
                "positive_score": scores[row, place],
                "negative_score": best[:, 3],
            }
        )

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = stream_blocks(rows, n_blocks, asked.join(nearest, "vec_id"), _index_of, search, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
