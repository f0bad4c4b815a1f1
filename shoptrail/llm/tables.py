"""Reading the corpus tables and small text helpers shared by the operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def corpus_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``pages``, ``embeddings``, ...) under ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z in lower case; other letters stay as they are; null is empty."""
    return F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
