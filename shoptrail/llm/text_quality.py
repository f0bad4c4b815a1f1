"""Score documents for quality with a Bradley-Terry ranking.

Of two documents, the better one wins with a probability that depends on the difference of their
scores. The scores are weighted sums of simple measures of the text, fitted so that labelled good
documents beat labelled bad ones. Documents pass if they score above the quantile that cuts off the
share of bad ones among the labelled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.labelled import held_out, learnable_labels
from shoptrail.llm.tables import corpus_table
from shoptrail.session import checkpointed

THRESHOLD = 0.3
# Documents that are paired with each other at a time, and pairs per document.
BLOCK = 20_000
PARTNERS = 5
RIDGE = 1e-3

MEASURES = (
    "upper-case letters per ASCII letter", "digits per character", "symbols per word",
    "bars per word", "exclamation marks per word", "sentence marks per word", "commas per word",
    "repeated neighbours per word", "distinct words per word", "distinct sentences per sentence",
    "characters per word", "non-ASCII bytes per character", "log of words", "lines per word",
)


def measures(text: str | None) -> list[float]:
    """The values of ``MEASURES`` for the whole of ``text``; null is an empty text."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
    words = text.lower().split()
    n_words, n_chars = max(len(words), 1), max(len(text), 1)
    upper, lower = int(counts[65:91].sum()), int(counts[97:123].sum())
    of = lambda marks: sum(int(counts[ord(mark)]) for mark in marks)
    sentences = [s for s in text.replace("!", ".").replace("\n", ".").split(".") if s.strip()]
    return [
        upper / max(upper + lower, 1),
        int(counts[48:58].sum()) / n_chars,
        min(of("#$%&*+/<=>@\\^_`{}~[]") / n_words, 5.0),
        min(of("|") / n_words, 2.0),
        min(of("!") / n_words, 3.0),
        min(of(".?") / n_words, 2.0),
        min(of(",;:") / n_words, 2.0),
        sum(map(str.__eq__, words, words[1:])) / n_words,
        len({*words}) / n_words ** 0.8,
        len({*sentences}) / max(len(sentences), 1),
        min(n_chars / n_words, 30.0),
        int(counts[128:].sum()) / n_chars,
        math.log(n_words),
        min(of("\n") / n_words, 1.0),
    ]


@dataclass(frozen=True)
class Quality:
    """A fitted ranking: the score of a text is ``weights`` times its measures, less ``cut``."""

    weights: tuple[float, ...] = (0.0,) * len(MEASURES)
    cut: float = 0.0

    def scores(self, values: np.ndarray) -> np.ndarray:
        """From 0 to 1; ``THRESHOLD`` is where the quantile cuts."""
        above = values @ np.array(self.weights) - self.cut + math.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)))


def paired(kinds: pd.DataFrame) -> pd.DataFrame:
    """By how much the measures of good documents exceed those of bad ones, in ``PARTNERS`` random pairs
    per document of ``kinds`` (label, values). Every document is in at least that many."""
    good, bad = (np.array(kinds.loc[kinds["label"] == k, "values"].tolist()) for k in (1, 0))
    if not len(good) or not len(bad):
        return pd.DataFrame({"difference": []})
    pick, n = np.random.default_rng(0), PARTNERS * len(kinds)
    left, right = (pick.permutation(np.resize(np.arange(len(side)), n)) for side in (good, bad))
    return pd.DataFrame({"difference": list(good[left] - bad[right])})


def fit_pairs(differences: DataFrame, scale: np.ndarray) -> np.ndarray:
    """Weights that minimise the logistic loss of the preferred side losing, by Newton's method. Each
    step sums up gradient and curvature where the ``differences`` are."""
    size = len(scale)
    weights = np.zeros(size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 2, size))
        for batch in batches:
            rows = batch["difference"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size) / scale
            wins = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            total[0] += len(rows)
            total[1] += rows.T @ (1 - wins)
            total[2:] += rows.T @ ((wins * (1 - wins))[:, None] * rows)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["sums"])

    for _ in range(100):
        parts = differences.mapInArrow(sums, "sums array<double>").collect()
        total = np.sum([r["sums"] for r in parts], axis=0).reshape(-1, size)
        n = max(total[0, 0], 1)
        gradient = total[1] / n - RIDGE * weights
        curvature = total[2:] / n + RIDGE * np.eye(size)
        step = np.linalg.solve(curvature, gradient)
        weights = weights + step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Quality:
    """Fit on all labelled documents (doc_id, ``label``) that are not held out. Good and bad ones meet in
    random blocks of about ``BLOCK`` documents. Without labels of both kinds all texts score alike and
    pass."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [measures(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(values, pa.list_(pa.float64()))], names=["doc_id", "values"]
            )

    # Measured before the join, so that no text is shuffled.
    texts = docs.where(~held_out()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    values = texts.mapInArrow(measured, "doc_id long, values array<double>")
    known = checkpointed(values.join(learnable_labels(labels, label), "doc_id"))
    spread = [F.stddev_pop(F.col("values")[k]) for k in range(len(MEASURES))]
    n, n_bad, *deviations = known.agg(F.count("*"), F.count_if(F.col("label") == 0), *spread).first()
    if n_bad in (0, n):
        return Quality()
    scale = np.array(deviations) + 1e-6
    block = F.pmod(F.xxhash64("doc_id"), F.lit(math.ceil(n / BLOCK))).alias("block")
    in_order = known.select(block, "label", "values", "doc_id").groupBy("block")
    pairs = in_order.applyInPandas(lambda rows: paired(rows.sort_values("doc_id")), "difference array<double>")
    weights = fit_pairs(checkpointed(pairs), scale) / scale
    # Halfway between the scores on both sides of the quantile, exact for up to a million documents.
    score = sum(F.col("values")[k] * float(w) for k, w in enumerate(weights))
    sides = F.percentile_approx(score, [(n_bad - 0.5) / n, (n_bad + 0.5) / n], 1_000_000)
    return Quality(tuple(map(float, weights)), sum(known.agg(sides).first()[0]) / 2)


def quality_of(text: Column, model: Quality) -> Column:
    """The score of a text column, from 0 to 1. Null texts count as empty."""

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([measures(text) for text in texts]).reshape(-1, len(MEASURES))
            yield pd.Series(model.scores(values))

    scored.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(scored, "double")(text.cast("string"))


def score_quality(docs: DataFrame, model: Quality) -> DataFrame:
    """doc_id and score of every document of ``docs`` (doc_id, text).

    Repeated rows and null ids come out as they came in; other columns are ignored.
    """
    return docs.select("doc_id", quality_of(F.col("text"), model).alias("score"))


def keep_good(docs: DataFrame, model: Quality, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``threshold`` or more."""
    return docs.where(quality_of(docs["text"], model) >= threshold)


def score_quality_job(spark: SparkSession, path: str) -> DataFrame:
    """Quality of all documents: doc_id, held_out, score and predicted."""
    docs = corpus_table(spark, path, "documents")
    model = fit_quality(docs, corpus_table(spark, path, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
