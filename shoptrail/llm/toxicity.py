"""Score documents for toxicity by the passages that stand out in them.

Words score by how much likelier they are in toxic documents, as log odds under a Dirichlet prior,
if that can't be chance; all others cost a little. One pass over a text then finds every stretch with
a maximal total score. How high such a total gets by chance in a clean text of the same length follows
an extreme-value law, and only what exceeds it counts as evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.labelled import MAX_LABELLED, held_out, labelled_texts
from shoptrail.llm.tables import corpus_table
from shoptrail.session import checkpointed

THRESHOLD = 0.5
# How many standard deviations a term's counts must lie above an equal share. Hardly one of ten
# thousand terms gets that far by chance.
MIN_Z = 4.0
# A term must also be so many times likelier in toxic texts: with enough texts, any difference is sure.
MIN_RATIO = 4.0
# Labelled documents that terms are learned from, at most. Rare toxic words take more of them than the
# calibration does.
MAX_TERM_TEXTS = 100_000
# Distinct terms that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 1_000_000
# Beginnings of words are terms too, so that inflected and compound forms are recognised.
STEMS = range(4, 9)
# Odd factors that turn one hash into several independent ones.
MULTIPLIERS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93]
# A passage counts if fewer than this many of its score are expected in a clean text.
MAX_EXPECTED = 0.05

_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Toxicity:
    """A fitted model. ``terms`` holds log odds of words and, ending in ``*``, of beginnings."""

    terms: dict[str, float]
    neutral: float = -0.01
    decay: float = 1.0  # of the extreme-value law
    rate: float = 0.01  # of the extreme-value law, per word
    slope: float = 1.0
    intercept: float = -3.0

    def evidence(self, scores: Iterable[float], n_words: int) -> float:
        """What passages score above chance, in units of the extreme-value law."""
        chance = math.log(max(self.rate * n_words, 1e-9))
        return sum(max(0.0, self.decay * score - max(chance, 0.0)) for score in scores)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.intercept))))


class WordScores(dict):
    """The score of each word: that of its best term, 0 for a neutral one. Remembers words."""

    def __init__(self, terms: dict[str, float], remembered: int = 300_000):
        super().__init__()
        self.terms, self.remembered = terms, remembered

    def __missing__(self, word: str) -> float:
        known = [self.terms[t] for t in terms_of(word) if t in self.terms]
        score = max(known, default=0.0)
        if len(self) < self.remembered:
            self[word] = score
        return score


def terms_of(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if n <= len(word))]


def scored_words(text: str | None, scores: WordScores) -> tuple[int, list[int], list[float]]:
    """The number of words of ``text``, and the places and scores of those that score."""
    found = list(map(scores.__getitem__, _WORD.findall((text or "").lower())))
    places = [i for i, score in enumerate(found) if score]
    return len(found), places, [found[i] for i in places]


def maximal_passages(
    places: list[int], scores: list[float], neutral: float
) -> list[tuple[int, int, float]]:
    """All maximal scoring stretches (first word, last word, score), in linear time.

    Words between the given places score ``neutral``, which is negative. Stretches are disjoint, and
    none can be extended or joined with others to a higher score.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, previous = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        total += neutral * (place - previous - 1)
        previous = place
        new = (place, place, total, total + score)
        total += score
        while True:
            # The last stretch that starts lower: joined if it also ends lower.
            keep = len(found)
            while keep and found[keep - 1][2] >= new[2]:
                keep -= 1
            if not keep or found[keep - 1][3] >= new[3]:
                break
            new = (found[keep - 1][0], new[1], found[keep - 1][2], new[3])
            del found[keep - 1 :]
        found.append(new)
    return [(first, last, after - before) for first, last, before, after in found]


def without_copies(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text) with about one text of each group of near-copies.

    Near-copies share most of their five-word shingles, and therefore, by chance, the smallest of the
    shingles' hashes. Of the texts that agree in one of several such minima the first one stays.
    """
    minima = [f"minimum_{i}" for i in range(len(MULTIPLIERS))]

    def signed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for frame in frames:
            rows = []
            for text in frame["text"]:
                words = _WORD.findall(text.lower())
                last = max(1, len(words) - 4)
                hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 5])) for i in range(last)]
                mixed = np.array(hashes, dtype=np.uint64)[:, None] * np.array(MULTIPLIERS, dtype=np.uint64)
                rows.append(mixed.min(axis=0).view(np.int64))
            yield pd.DataFrame(np.array(rows).reshape(-1, len(minima)), columns=minima).assign(
                doc_id=frame["doc_id"].to_numpy()
            )

    schema = ", ".join(f"{name} long" for name in ["doc_id", *minima])
    signatures = checkpointed(texts.mapInPandas(signed, schema))
    kept = signatures.select("doc_id").distinct()
    for minimum in minima:
        first = signatures.groupBy(minimum).agg(F.min("doc_id").alias("doc_id"))
        kept = kept.join(first, "doc_id", "left_semi")
    return texts.join(kept, "doc_id", "left_semi")


def term_counts(texts: DataFrame, name: str) -> DataFrame:
    """Terms, each with the number of ``texts`` that hold it as column ``name``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"term": pa.array([*seen], pa.string()), name: pa.array([*seen.values()], pa.int64())}
            )

        for batch in batches:
            for text in batch["text"].to_pylist():
                words = {*_WORD.findall(text.lower())}
                seen.update({term for word in words for term in terms_of(word)})
                if len(seen) > COUNTED_AT_ONCE:
                    yield counts()
                    seen.clear()
        yield counts()

    parts = texts.select("text").mapInArrow(counted, f"term string, {name} long")
    return parts.groupBy("term").agg(F.sum(name).alias(name))


def toxic_terms(texts: DataFrame) -> dict[str, float]:
    """Terms that are surely likelier in the ``texts`` (doc_id, text, label) labelled 1, with their log
    odds.

    The Dirichlet prior follows the share of all texts that hold a term, and weighs as much as the
    texts labelled 1. So log odds depend on shares alone, not on how many texts there are, and how
    sure a term is comes from a likelihood-ratio test. A toxic text that was copied many times counts
    once, or all of its words would seem toxic.
    """
    toxic_texts = checkpointed(without_copies(texts.where("label = 1")))
    clean_texts = texts.where("label = 0")
    toxic, clean = float(toxic_texts.count()), float(clean_texts.count())
    if not clean or not toxic:
        return {}
    held = F.col("clean") + F.col("toxic")
    prior = held * (toxic / (clean + toxic))

    def log_share(count: str, of: float) -> Column:
        return F.log((F.col(count) + prior) / (of + toxic))

    def surprise(count: str, of: float) -> Column:
        ratio = F.col(count) / (held * (of / (clean + toxic)))
        return F.when(F.col(count) > 0, F.col(count) * F.log(ratio)).otherwise(0.0)

    rows = (
        term_counts(toxic_texts, "toxic")
        .join(term_counts(clean_texts, "clean"), "term", "left")
        .fillna(0, "clean")
        .withColumn("odds", log_share("toxic", toxic) - log_share("clean", clean))
        .where((F.col("odds") > math.log(MIN_RATIO)) & (2 * (surprise("toxic", toxic) + surprise("clean", clean)) > MIN_Z**2))
        .select("term", "odds")
        .collect()
    )
    return {r["term"]: r["odds"] for r in rows}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_labelled: int = MAX_LABELLED,
    max_term_texts: int = MAX_TERM_TEXTS,
) -> Toxicity:
    """Fit on labelled documents (doc_id, ``label``) that are not held out.

    Terms are learned from up to ``max_term_texts`` of them. What passages score by chance, and the final
    logistic line, come from up to ``max_labelled``. Without labels of both kinds every text gets the
    same low score.
    """
    terms = toxic_terms(labelled_texts(docs, labels, label, max_term_texts))
    if not terms:
        return Toxicity(terms)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(terms)
        for batch in batches:
            found = [scored_words(text, scores) for text in batch["text"].to_pylist()]
            n_words, places, values = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_pydict(
                {"label": batch["label"], "n_words": pa.array(n_words, pa.int64()),
                 "places": pa.array(places, pa.list_(pa.int32())),
                 "hits": pa.array(values, pa.list_(pa.float64()))}
            )

    seen = checkpointed(
        labelled_texts(docs, labels, label, max_labelled).mapInArrow(
            hits, "label int, n_words long, places array<int>, hits array<double>"
        )
    )
    totals = {
        r["label"]: (r["words"], r["hits"])
        for r in seen.groupBy("label")
        .agg(F.sum("n_words").alias("words"), F.sum(F.size("hits")).alias("hits"))
        .collect()
    }
    if len(totals) < 2:
        return Toxicity(terms)
    share = [(totals[k][1] + 1) / (totals[k][0] + 2) for k in (0, 1)]
    neutral = min(-1e-3, math.log1p(-share[1]) - math.log1p(-share[0]))
    chance_hits = (
        seen.where("label = 0")
        .select(F.explode("hits").alias("hit"))
        .groupBy(F.round("hit", 2).alias("hit"))
        .count()
        .collect()
    )
    decay = _decay(
        {r["hit"]: r["count"] for r in chance_hits}, totals[0][0], neutral, max(terms.values())
    )
    passages = checkpointed(_passage_scores(seen, neutral))
    chance = F.col("n_words") * F.exp(-decay * F.coalesce(F.array_max("scores"), F.lit(0.0)))
    n_clean, expected = passages.where("label = 0").agg(F.count("*"), F.sum(chance)).first()
    model = Toxicity(terms, neutral, decay, n_clean / max(expected, 1.0))
    fitted = _evidence_of(passages, Toxicity({}, neutral, decay, model.rate)).limit(max_labelled).toPandas()
    slope, intercept = logistic_line(fitted["evidence"].to_numpy(), fitted["label"].to_numpy())
    return Toxicity(terms, neutral, decay, model.rate, slope, intercept)


def _passage_scores(seen: DataFrame, neutral: float) -> DataFrame:
    """label, n_words and the scores of all maximal passages of each text."""

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["scores"] = [
                [score for *_, score in maximal_passages(places.tolist(), hits.tolist(), neutral)]
                for places, hits in zip(frame.pop("places"), frame.pop("hits"), strict=True)
            ]
            yield frame

    return seen.mapInPandas(found, "label int, n_words long, scores array<double>")


def _evidence_of(passages: DataFrame, model: Toxicity) -> DataFrame:
    """label and evidence of each text."""

    def weighed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            evidence = [
                model.evidence(scores, n) for scores, n in zip(frame["scores"], frame["n_words"], strict=True)
            ]
            yield pd.DataFrame({"label": frame["label"], "evidence": np.array(evidence, dtype=float)})

    return passages.mapInPandas(weighed, "label int, evidence double")


def _decay(hits: dict[float, int], n_words: int, neutral: float, top: float) -> float:
    """The positive root of E[exp(decay * score)] = 1 over the words of clean texts."""
    values = np.array([*hits, top])
    share = np.array([*hits.values(), 1.0]) / (n_words + 1)
    low, high = 1e-3, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (share * np.exp(middle * values)).sum() + (1 - share.sum()) * math.exp(middle * neutral)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def logistic_line(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope (not negative) and intercept of a logistic regression, with a weak prior."""
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (label - p) - 1e-2 * weights
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(weights[0]), 0.0), float(weights[1])


def toxicity_of(text: Column, model: Toxicity) -> Column:
    """The struct (score, passages) of a text column: the probability that it is toxic, and its
    significant passages as (first_word, last_word, expected), where expected is how many passages
    like it a clean text of this length has by chance. Null texts count as empty."""

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model.terms)
        for texts in batches:
            rows = []
            for text in texts:
                n_words, places, hits = scored_words(text, scores)
                passages = maximal_passages(places, hits, model.neutral)
                expected = [
                    (first, last, model.rate * n_words * math.exp(-model.decay * score))
                    for first, last, score in passages
                ]
                rows.append(
                    (model.probability(model.evidence((p[2] for p in passages), n_words)),
                     [dict(zip(("first_word", "last_word", "expected"), e, strict=True))
                      for e in expected if e[2] < MAX_EXPECTED])
                )
            yield pd.DataFrame(rows, columns=["score", "passages"])

    scored.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    schema = "score double, passages array<struct<first_word: int, last_word: int, expected: double>>"
    return F.pandas_udf(scored, schema)(text.cast("string"))


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """doc_id, score and passages of every document of ``docs`` (doc_id, text).

    Empty and null texts get the score of a text without any toxic word; repeated rows and null ids
    come out as they came in; other columns are ignored.
    """
    found = toxicity_of(F.col("text"), model)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def drop_toxic(docs: DataFrame, model: Toxicity, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose toxicity score is below ``threshold``."""
    return docs.where(toxicity_of(docs["text"], model)["score"] < threshold)


def score_toxicity_job(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out, score, predicted and passages."""
    docs = corpus_table(spark, path, "documents")
    model = fit_toxicity(docs, corpus_table(spark, path, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )
