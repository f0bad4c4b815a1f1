"""Long-run page shares under a damped random walk over observed page transitions.

The walk follows an observed transition with probability ``damping`` (in proportion to how
often it was taken) and jumps to a uniformly chosen page otherwise; a page with no observed
exit jumps uniformly. The scores are the walk's stationary distribution, found by power
iteration on DataFrames: each step joins the current scores to the transition probabilities
and sums per target page. The page graph is bounded by the page dimension, so every step is a
small job; each step is saved as a reliable checkpoint in the cluster's checkpoint folder, and the
only values brought to the driver are two scalars per step (the mass on pages without exits
and the change since the previous step).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.paths import page_transitions
from shoptrail.plans.runner import on_tables
from shoptrail.session import shared_work_dir
from shoptrail.sources.tables import Clickstream


def _ensure_checkpoint_dir(spark) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_work_dir(spark))


def stationary_scores(
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
) -> DataFrame:
    """``(page_id, score)`` for every page seen in ``transitions`` (columns ``from_page_id``,
    ``to_page_id``, ``num_transitions``). Iterates until the L1 change between steps is below
    ``tolerance``; the error left is at most ``tolerance * damping / (1 - damping)``. Fails if that takes more than
    ``max_iterations`` steps."""
    spark = transitions.sparkSession
    _ensure_checkpoint_dir(spark)
    edges = transitions.select(
        F.col("from_page_id").alias("src"),
        F.col("to_page_id").alias("dst"),
        F.col("num_transitions").cast("double").alias("w"),
    )
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    probs = (
        edges.join(out, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    nodes = (
        edges.select(F.col("src").alias("page_id"))
        .union(edges.select(F.col("dst").alias("page_id")))
        .distinct()
        .join(out.select(F.col("src").alias("page_id"), F.lit(False).alias("dangling")),
              "page_id", "left")
        .select("page_id", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("page_id", F.lit(0.0).alias("score"))
    scores = nodes.withColumn("score", F.lit(1.0 / n))
    dangling_mass = scores.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_iterations):
        inflow = (
            probs.join(scores.select(F.col("page_id").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("page_id"))
            .agg(F.sum(F.col("p") * F.col("score")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        updated = (
            scores.join(inflow, "page_id", "left")
            .select(
                "page_id",
                "dangling",
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
                F.col("score").alias("previous"),
            )
        )
        # Each step reads the previous one twice; a checkpoint keeps the plan one step deep.
        updated = updated.checkpoint()
        stats = updated.agg(
            F.sum(F.when(F.col("dangling"), F.col("score"))).alias("dm"),
            F.sum(F.abs(F.col("score") - F.col("previous"))).alias("delta"),
        ).first()
        scores = updated.drop("previous")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tolerance:
            return scores.select("page_id", "score")
    raise RuntimeError(f"the scores still change by {stats['delta']} after {max_iterations} steps")


def page_transition_stationary(cs: Clickstream, damping: float = 0.85) -> DataFrame:
    """Long-run share of page views per page under a damped random walk over the observed
    page-to-page moves."""
    return stationary_scores(page_transitions(cs), damping=damping)


page_transition_stationary_job = on_tables(page_transition_stationary)
