"""Turning an analysis of a Clickstream into a job over a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.tables import Clickstream, load_clickstream


def on_tables(
    analysis: Callable[..., DataFrame], **params
) -> Callable[[SparkSession, str], DataFrame]:
    """A function of ``(spark, path)`` that loads the tables under ``path`` and runs
    ``analysis(clickstream, **params)``."""

    def job(spark: SparkSession, path: str) -> DataFrame:
        return analysis(load_clickstream(spark, path), **params)

    job.__name__ = job.__qualname__ = f"{analysis.__name__}_job"
    job.__doc__ = f"Load the tables under ``path`` and run ``{analysis.__name__}``.\n\n" + (
        analysis.__doc__ or ""
    )
    return job
