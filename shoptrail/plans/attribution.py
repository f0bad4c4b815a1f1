"""Markov-chain attribution of purchases to campaigns by their removal effect.

A user's visits, in start order, form journeys: a journey ends at a purchasing visit (a
conversion) or at the user's last visit (no conversion). Each visit is one step of its journey,
in the state of the campaign whose ad the visit showed (the campaign running at its start, when
the visit had an impression) or ``(no campaign)`` otherwise. A first-order chain over the states
plus ``(start)``, ``(conversion)`` and ``(null)`` is estimated from the counted transitions.

A campaign's removal effect is the share of the chain's conversion probability that is lost
when the campaign's state is removed (its incoming transitions go to ``(null)``). Purchases are
then split among campaigns and the no-campaign state in proportion to the removal effects.

Plan: visits come from the visit summary (one shuffle by visit); journeys are numbered by
windows per (user, day) plus a window over one row per (user, day), so a very active user is
not sorted in one task; transitions are counted by one aggregate, so the work grows with the visits
while the result of that aggregate is bounded by the squared number of states, i.e. by the
campaign dimension. Only that small matrix reaches the driver, where the absorbing chain is
solved exactly; its size is checked before it is collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.plans.campaign_table import visit_summary
from shoptrail.plans.runner import on_tables
from shoptrail.session import checkpointed
from shoptrail.sources.tables import Clickstream

START, CONVERSION, NULL, NO_CAMPAIGN = "(start)", "(conversion)", "(null)", "(no campaign)"
MAX_STATES = 10_000


def journey_steps(cs: Clickstream, summary: DataFrame | None = None) -> DataFrame:
    """One row per visit: ``user_id, visit_id, state, purchase_flag, journey, step,
    prev_state, prev_flag, last_of_user``. ``journey`` numbers the user's journeys (purchases
    before the visit), ``step`` is the visit's place in its journey, ``prev_*`` describe the
    user's previous visit and ``last_of_user`` marks the user's last visit.

    The ordering work is split by (user, day), so a user with a very large share of all visits
    is spread over as many tasks as it has active days; only one small row per (user, day)
    meets a window over the whole user.
    """
    visits = summary if summary is not None else visit_summary(cs)
    flag = F.col("purchase_flag")
    state = F.when(
        (F.col("impression") > 0) & F.col("campaign_name").isNotNull(), F.col("campaign_name")
    ).otherwise(F.lit(NO_CAMPAIGN))
    base = visits.select(
        "user_id",
        "visit_id",
        "visit_start_time",
        "purchase_flag",
        state.alias("state"),
        F.to_date("visit_start_time").alias("day"),
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("visit_start_time", "visit_id")
    earlier_in_day = in_day.rowsBetween(Window.unboundedPreceding, -1)
    flagged = base.withColumn("pos_in_day", F.row_number().over(in_day)).select(
        "*",
        F.coalesce(F.sum(flag).over(earlier_in_day), F.lit(0)).alias("bought_in_day"),
        F.max(F.when(flag == 1, F.col("pos_in_day"))).over(earlier_in_day).alias("buy_pos_in_day"),
        F.lag("state").over(in_day).alias("_lag_state"),
        F.lag(flag).over(in_day).alias("_lag_flag"),
    )

    per_day = flagged.groupBy("user_id", "day").agg(
        F.count("*").alias("n_day"),
        F.sum(flag).alias("bought_day"),
        F.max(F.when(flag == 1, F.col("pos_in_day"))).alias("last_buy_pos_day"),
        F.max_by(F.struct("state", "purchase_flag"), F.struct("visit_start_time", "visit_id"))
        .alias("day_last"),
    )
    by_user = Window.partitionBy("user_id").orderBy("day")
    earlier_days = by_user.rowsBetween(Window.unboundedPreceding, -1)
    days = per_day.withColumn(
        "visits_before", F.coalesce(F.sum("n_day").over(earlier_days), F.lit(0))
    ).select(
        "user_id",
        "day",
        "n_day",
        "visits_before",
        F.coalesce(F.sum("bought_day").over(earlier_days), F.lit(0)).alias("bought_before"),
        F.max(F.col("visits_before") + F.col("last_buy_pos_day"))
        .over(earlier_days)
        .alias("buy_idx_before"),
        F.lag("day_last").over(by_user).alias("prev_day_last"),
        F.lead("day").over(by_user).isNull().alias("last_day"),
    )

    steps = flagged.join(days, ["user_id", "day"], "inner")
    first_in_day = F.col("pos_in_day") == 1
    idx = F.col("visits_before") + F.col("pos_in_day")
    last_buy_idx = F.greatest(
        F.coalesce(F.col("buy_idx_before"), F.lit(0)),
        F.coalesce(F.col("visits_before") + F.col("buy_pos_in_day"), F.lit(0)),
    )
    return steps.select(
        "user_id",
        "visit_id",
        "visit_start_time",
        "state",
        "purchase_flag",
        (F.col("bought_before") + F.col("bought_in_day")).cast("long").alias("journey"),
        (idx - last_buy_idx).cast("long").alias("step"),
        F.when(first_in_day, F.col("prev_day_last.state"))
        .otherwise(F.col("_lag_state"))
        .alias("prev_state"),
        F.when(first_in_day, F.col("prev_day_last.purchase_flag"))
        .otherwise(F.col("_lag_flag"))
        .alias("prev_flag"),
        ((F.col("pos_in_day") == F.col("n_day")) & F.col("last_day")).alias("last_of_user"),
    )


def transition_counts(steps: DataFrame) -> DataFrame:
    """``from_state, to_state, num`` over all journeys, including the start and end moves: a
    journey starts at a user's first visit or after a purchasing visit, and ends at a purchasing
    visit (conversion) or at the user's last visit (null)."""
    opens = F.col("prev_state").isNull() | (F.col("prev_flag") == 1)
    moves = steps.select(
        F.when(opens, F.lit(START)).otherwise(F.col("prev_state")).alias("from_state"),
        F.col("state").alias("to_state"),
    )
    bought = F.col("purchase_flag") == 1
    ends = steps.where(bought | F.col("last_of_user")).select(
        F.col("state").alias("from_state"),
        F.when(bought, F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("to_state"),
    )
    every = moves.unionByName(ends)
    return every.groupBy("from_state", "to_state").agg(F.count("*").alias("num"))


def conversion_without_each(counts) -> tuple[float, dict[str, float]]:
    """From ``(from_state, to_state, num)`` rows, the probability of getting from ``(start)`` to
    ``(conversion)``, and for each state that of getting there without passing through it.

    One inverse serves all states: what a state takes along when it goes is the probability of
    ever reaching it times that of converting from there.
    """
    states = sorted({s for src, dst, _ in counts for s in (src, dst)} - {START, CONVERSION, NULL})
    index = {s: i for i, s in enumerate([START, *states])}
    moves = np.zeros((len(index), len(index)))
    converts, total = np.zeros((2, len(index)))
    for src, dst, num in counts:
        total[index[src]] += num
        if dst == CONVERSION:
            converts[index[src]] += num
        elif dst != NULL:
            moves[index[src], index[dst]] += num
    total = np.maximum(total, 1)
    visits = np.linalg.inv(np.eye(len(index)) - moves / total[:, None])  # expected visits
    conversion = visits @ (converts / total)
    lost = visits[0] / np.diag(visits) * conversion
    return float(conversion[0]), {s: float(conversion[0] - lost[index[s]]) for s in states}


def campaign_removal_effect(cs: Clickstream) -> DataFrame:
    """Per state (each campaign and ``(no campaign)``): journeys and purchases touching it, the
    conversion probability without it, its removal effect and its attributed purchases."""
    steps = checkpointed(journey_steps(cs))
    counts_df = transition_counts(steps)
    num_states = counts_df.select("from_state").union(counts_df.select("to_state")).distinct()
    if num_states.count() > MAX_STATES:
        raise ValueError("too many journey states to solve the chain on one machine")
    base, without_each = conversion_without_each([tuple(r) for r in counts_df.collect()])
    effects = {
        channel: (without, 1.0 - without / base if base > 0 else 0.0)
        for channel, without in without_each.items()
    }
    total_effect = sum(e for _, e in effects.values())

    journeys = steps.groupBy("user_id", "journey").agg(
        F.collect_set("state").alias("states"), F.max("purchase_flag").alias("converted")
    )
    touched = (
        journeys.select(F.explode("states").alias("state"), "converted")
        .groupBy("state")
        .agg(
            F.count("*").alias("journeys"),
            F.sum("converted").cast("long").alias("converting_journeys"),
        )
    )
    purchases = steps.agg(F.sum("purchase_flag").cast("long").alias("p")).first()["p"] or 0
    spark = steps.sparkSession
    rows = [
        (
            channel,
            float(base),
            float(without),
            float(effect),
            float(purchases * effect / total_effect) if total_effect > 0 else 0.0,
        )
        for channel, (without, effect) in effects.items()
    ]
    result = spark.createDataFrame(
        rows,
        "state string, conversion_probability double, conversion_without double, "
        "removal_effect double, attributed_purchases double",
    )
    return result.join(touched, "state", "left").select(
        F.col("state").alias("campaign_name"),
        F.coalesce("journeys", F.lit(0)).cast("long").alias("journeys"),
        F.coalesce("converting_journeys", F.lit(0)).cast("long").alias("converting_journeys"),
        "conversion_probability",
        "conversion_without",
        "removal_effect",
        "attributed_purchases",
    )


def first_last_touch_attribution(cs: Clickstream) -> DataFrame:
    """Purchases credited to the first and to the last step of each converting journey, per
    state (each campaign and ``(no campaign)``), with the converting journeys touching it: the
    single-touch baselines to read the removal effect against.

    Each journey is reduced by one hash aggregate on (user, journey) with partial aggregation,
    so a long journey of a very active user is combined across tasks before its final merge."""
    steps = journey_steps(cs)
    journeys = steps.groupBy("user_id", "journey").agg(
        F.min_by("state", "step").alias("first_state"),
        F.max_by("state", "step").alias("last_state"),
        F.max("purchase_flag").alias("converted"),
        F.collect_set("state").alias("states"),
    ).where(F.col("converted") == 1)
    touches = journeys.select(
        F.explode(
            F.array(
                F.struct(F.col("first_state").alias("state"), F.lit("first").alias("kind")),
                F.struct(F.col("last_state").alias("state"), F.lit("last").alias("kind")),
            )
        ).alias("t")
    ).select("t.state", "t.kind")
    credited = touches.groupBy("state").agg(
        F.count_if(F.col("kind") == "first").alias("first_touch_purchases"),
        F.count_if(F.col("kind") == "last").alias("last_touch_purchases"),
    )
    touching = (
        journeys.select(F.explode("states").alias("state"))
        .groupBy("state")
        .agg(F.count("*").alias("converting_journeys"))
    )
    return touching.join(credited, "state", "left").select(
        F.col("state").alias("campaign_name"),
        "converting_journeys",
        F.coalesce("first_touch_purchases", F.lit(0)).cast("long").alias("first_touch_purchases"),
        F.coalesce("last_touch_purchases", F.lit(0)).cast("long").alias("last_touch_purchases"),
    )


campaign_removal_effect_job = on_tables(campaign_removal_effect)
first_last_touch_attribution_job = on_tables(first_last_touch_attribution)
