"""Labelled documents to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.session import checkpointed

# Labelled documents that a model is fitted on, at most.
MAX_LABELLED = 20_000


def held_out() -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learnable_labels(labels: DataFrame, label: str) -> DataFrame:
    """doc_id and label (0 or 1) of the documents that a model may learn from. A document with
    contradicting labels counts as 1."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label).cast("int").alias("label"))
    )


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """doc_id, text and ``label`` (0 or 1) of labelled documents, kept in the shared folder.

    Takes the labels of up to ``max_labelled`` documents that are not held out, in a random but
    repeatable choice. Only these labels are broadcast, so no text is shuffled.
    """
    chosen = learnable_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return checkpointed(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"))
