"""The steps that a job keeps in the shared folder."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import functions as F

from shoptrail.session import checkpointed


def test_a_kept_step_leaves_no_shuffle_files(spark):
    # The files of a session lie beside the folder that Spark made for the files it distributes.
    disk = Path(SparkFiles.getRootDirectory()).parents[1]

    def shuffled():
        return {*disk.glob("blockmgr-*/*/shuffle_*.data")}

    before = shuffled()
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count()
    kept = checkpointed(counts)
    for _ in range(50):
        if not (left := shuffled() - before):
            break
        time.sleep(0.2)
    assert not left
    assert sorted(kept.collect()) == [(digit, 100) for digit in range(10)]
