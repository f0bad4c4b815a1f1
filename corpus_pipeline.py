"""From raw documents to packed training sequences, in five stages.

Toxic and low-quality documents go, one document of each group of near-copies stays, the sources are
mixed to their target weights, and the result is packed into sequences. Every stage but the last
returns rows of the documents table, so stages can be rerun or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import mixing, packing, simhash, text_quality, toxicity
from shoptrail.llm.tables import corpus_table
from shoptrail.session import fresh_location


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not toxic."""
    model = toxicity.fit_toxicity(docs, corpus_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of sufficient quality."""
    model = text_quality.fit_quality(docs, corpus_table(spark, sf_dir, "labels"))
    return text_quality.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that keeps every source at its target weight."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs)).drop("mix_slot")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences, which keep the mixed order."""
    return packing.pack_in_order(docs, packing.default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each result kept in the shared folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        location = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
