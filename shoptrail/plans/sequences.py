"""The page sequences that many visits follow."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.events import PAGE_VIEW, distinct_events
from shoptrail.plans.runner import on_tables
from shoptrail.session import checkpointed
from shoptrail.sources.tables import Clickstream

ANY_LENGTH = 2**31 - 1


def frequent_page_sequences(cs: Clickstream, min_share: float = 0.01) -> DataFrame:
    """Every sequence of two or more pages that at least ``min_share`` of the visits view in this order,
    with or without other pages in between.

    The sequences are mined by PrefixSpan: frequent beginnings are extended page by page on all
    executors until what follows them is small enough for one task.
    """
    views = cs.event_types.where(F.col("event_name") == PAGE_VIEW).select("event_type").distinct()
    seen = distinct_events(cs.events.where("page_id IS NOT NULL"), ["page_id", "event_type"])
    step = F.struct("sequence_number", "page_id")
    visits = checkpointed(
        seen.join(views, "event_type")
        .groupBy("visit_id")
        .agg(F.array_sort(F.collect_list(step)).alias("steps"))
        .select(F.transform("steps", lambda s: F.array(s["page_id"])).alias("sequence"))
    )
    total = visits.count()
    if not total:
        return visits.select(
            F.lit("").alias("pages"), F.lit(0).alias("num_pages"), F.lit(0).cast("long").alias("num_visits"),
            F.lit(0.0).alias("visit_share"),
        )
    # The miner rounds its threshold up, so it gets one that is lower by a hair.
    miner = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=ANY_LENGTH)
    return (
        miner.findFrequentSequentialPatterns(visits)
        .where(F.size("sequence") > 1)
        .select(
            F.array_join(F.flatten("sequence").cast("array<string>"), ", ").alias("pages"),
            F.size("sequence").alias("num_pages"),
            F.col("freq").alias("num_visits"),
            (F.col("freq") / F.lit(total)).alias("visit_share"),
        )
        .where(F.col("visit_share") >= min_share)
    )


frequent_page_sequences_job = on_tables(frequent_page_sequences)
