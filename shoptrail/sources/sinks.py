"""Writing derived tables and reading them back."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS = "runs"


def materialize(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``location`` and return the table read back.

    The write fails, leaving the location untouched, when it already exists. Reading back cuts the
    lineage: later queries start from the saved files instead of recomputing the plan.
    """
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.parquet(location)


def save_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Save ``tables`` under ``root`` in place of those of earlier runs; returns them read back.

    Each run writes into a folder of its own and is entered in the table ``runs`` last, all of its
    tables at once. Until then, and if it fails, :func:`saved_table` keeps finding those of the run
    before. Nothing is deleted: jobs that still read older tables can finish, and the storage's own
    retention rules can remove folders of old runs.
    """
    if not tables:
        return {}
    run = f"{time.time_ns():020d}"
    saved = {name: materialize(df, f"{root}/{run}/{name}") for name, df in tables.items()}
    spark = next(iter(tables.values())).sparkSession
    entries = [(run, name, df.count()) for name, df in saved.items()]
    runs = spark.createDataFrame(entries, "run string, table_name string, num_rows long")
    runs.coalesce(1).write.mode("append").parquet(f"{root}/{RUNS}")
    return saved


def saved_tables(spark: SparkSession, root: str) -> DataFrame:
    """``run, table_name, num_rows`` of the newest run that saved tables under ``root``."""
    runs = spark.read.parquet(f"{root}/{RUNS}")
    return runs.where(F.col("run") == runs.agg(F.max("run")).first()[0])


def saved_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` as the newest run saved it under ``root``."""
    run = saved_tables(spark, root).first()["run"]
    return spark.read.parquet(f"{root}/{run}/{name}")
