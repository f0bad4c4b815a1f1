"""Tables merged batch by batch on plain Parquet: one version folder per batch, latest wins.

Plain Parquet has no row-level update, so a merged table is kept as versions: batch ``N``
writes the new full rows of every key it touches to the partition ``batch=N`` of the table's
folder, and the table's current content is, per key, the row of the highest batch. Writing a
batch replaces exactly its own partition (dynamic partition overwrite), and a batch computes its
rows only from versions older than itself, so replaying a batch after a failure rewrites the
same rows: merges are idempotent and a restart neither loses nor double counts. Untouched keys
are never rewritten.

Superseded rows and small files add up, so a table can be compacted now and then: :func:`compact`
writes its current content once more, in a folder beside the table's, and from then on only that
and newer versions are read. The versions it covers stay on storage until someone removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoptrail.sources.sinks import save_tables, saved_tables

BATCH = "batch"
THROUGH = "through_"


def write_version(
    df: DataFrame, location: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as version ``batch_id`` of the table at ``location``, replacing any earlier
    attempt at the same batch and leaving every other version untouched. ``partition_by``
    columns partition the table ahead of the batch (for pruning by, say, event date). Rows are first
    brought together, so that the number of files follows the data and not the tasks."""
    df = df.hint("rebalance", *(F.col(c) for c in partition_by))
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(location)
    )


def _read(spark: SparkSession, location: str) -> DataFrame | None:
    try:
        return spark.read.parquet(location)
    except AnalysisException:
        return None


def _compacted(location: str) -> str:
    return f"{location.rstrip('/')}_compacted"


def compacted_through(spark: SparkSession, location: str) -> int | None:
    """The last batch that the newest compaction of the table covers; None if there was none."""
    try:
        name = saved_tables(spark, _compacted(location)).first()["table_name"]
    except AnalysisException:
        return None
    return int(name.removeprefix(THROUGH))


def compact(
    spark: SparkSession, location: str, key: Sequence[str], columns: Sequence[str]
) -> None:
    """Store the table's current content as one version, in as few files as its size asks for.

    The content doesn't change, batches can go on being merged, and with no new version since the
    last compaction nothing is written. A compaction that stops midway is never read. Nothing is
    deleted; the versions that it covers are needed only to replay one of their own batches.
    """
    stored = _read(spark, location)
    newest = None if stored is None else stored.agg(F.max(BATCH)).first()[0]
    if newest is None or newest <= (compacted_through(spark, location) or -1):
        return
    content = current(spark, location, key, columns, before=newest + 1)
    save_tables({f"{THROUGH}{newest}": content.hint("rebalance")}, _compacted(location))


def all_versions(
    spark: SparkSession,
    location: str,
    columns: Sequence[str],
    before: int | None = None,
    where: Column | None = None,
) -> DataFrame | None:
    """Every stored row (with its ``batch``) of versions older than ``before`` (all when None)
    that satisfies ``where``, or None while the table has no version yet. Conditions on
    partition columns prune partitions. What a compaction has summed up comes as one version."""
    df = _read(spark, location)
    through = compacted_through(spark, location)
    if through is not None and (before is None or through < before):
        run = saved_tables(spark, _compacted(location)).first()["run"]
        saved = spark.read.parquet(f"{_compacted(location)}/{run}/{THROUGH}{through}")
        whole = saved.withColumn(BATCH, F.lit(through).cast("long"))
        newer = None if df is None else df.where(F.col(BATCH) > through)
        df = whole if newer is None else whole.unionByName(newer.select(*whole.columns))
    if df is None:
        return None
    if before is not None:
        df = df.where(F.col(BATCH) < F.lit(int(before)))
    if where is not None:
        df = df.where(where)
    return df.select(*columns, BATCH)


def latest(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the row of the most recent version, without the ``batch`` column."""
    values = [c for c in versions.columns if c not in key and c != BATCH]
    newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_row")
    return versions.groupBy(*key).agg(newest).select(*key, *[f"_row.{c}" for c in values])


def current(
    spark: SparkSession,
    location: str,
    key: Sequence[str],
    columns: Sequence[str],
    before: int | None = None,
) -> DataFrame | None:
    """The merged table as of just before batch ``before`` (the newest when None)."""
    versions = all_versions(spark, location, [*key, *columns], before)
    return None if versions is None else latest(versions, key)
