"""Spark session settings the analyses are tuned for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime sizes, merges
# small shuffle partitions and splits skewed ones (the crawler cookie holds a large share of
# all events), and timestamps stay zone-free.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    app_name: str = "shoptrail",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied.

    ``master`` is left to the cluster manager when None. ``shuffle_partitions`` should be sized
    so one shuffle partition holds roughly 100-200 MB at the target data size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for saved tables and checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or the one set on the
    SparkContext). Only a session that runs in one process (master ``local[...]``) gets a new
    temporary folder when none is set; a cluster session without one is an error, because
    executors cannot read each other's local files.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="shoptrail-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared folder, so that later reads neither repeat
    the work nor depend on an executor that may be gone. Spark removes the shuffle files of that
    computation when it ends; otherwise those of all steps of a job would fill the disks together."""
    spark = frame.sparkSession
    shared_work_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # The setting holds for frames made from here on.
        return frame.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, not yet existing location for a table named ``name`` under the shared folder."""
    return f"{shared_work_dir(spark)}/shoptrail/{name}-{uuid.uuid4().hex[:12]}"


def saved_location(spark: SparkSession, name: str, source: str) -> str:
    """Where tables derived from those under ``source`` are kept for the purpose ``name``: always the
    same place in the shared folder, so that later queries find them
    (:func:`shoptrail.sources.sinks.saved_table`)."""
    return f"{shared_work_dir(spark)}/shoptrail/saved/{name}-{zlib.crc32(source.encode()):08x}"
