"""Order documents so that every source keeps to its target weight all the way through.

The sources take turns like tasks that share one processor fairly (Pfair scheduling). A source of
weight ``w`` is cut into blocks; its block ``j`` is released at slot ``floor(j / w)`` and due at
slot ``ceil((j + 1) / w)``, and each slot goes to the released block that is due first. While all
sources last, each one's share of the blocks so far is then less than one block off its target.

The schedule repeats after a cycle of whole slots per source, so only one cycle of it is ever computed.
The cycle's length is chosen to suit the weights: those that are whole parts of some number up to
``CYCLE``, such as percentages, are met exactly however long the corpus is. Others are rounded to
the nearest slot. The documents are placed by DataFrame expressions alone.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.tables import corpus_table

BLOCK_CHARS = 200_000
# Slots of a cycle at most.
CYCLE = 50_000
# Sources named with a weight of their own at most; the rest share one weight.
MAX_SOURCES = 2000
TEMPERATURE = 0.7
UNBOUNDED = Window.unboundedPreceding

# Working columns, named so that they meet no column of the documents.
SOURCE, SIZE, TURN, CHUNK, START, BLOCK, BLOCKS, SLOT = (
    f"mixing: {name}"
    for name in ("source", "size", "turn", "chunk", "start", "block", "blocks", "slot")
)


def best_cycle(weights: dict[str, float], longest: int = CYCLE) -> int:
    """The cycle length up to ``longest`` at which no source is far from a whole number of slots.

    Only the upper half is tried, since it holds a multiple of every shorter length.
    """
    lengths = np.arange(max(longest // 2, len(weights)) + 1, longest + 1)
    if not weights or not len(lengths):
        return longest
    total = sum(weights.values())
    furthest = np.zeros(len(lengths))
    for weight in weights.values():
        slots = lengths * (weight / total)
        # A source that gets less than one slot is rounded up to it.
        furthest = np.maximum(furthest, np.abs(slots - np.maximum(np.rint(slots), 1)))
    return int(lengths[np.argmin(furthest.round(6))])


def fair_cycle(weights: dict[str, float], cycle: int = CYCLE) -> list[tuple[str, int, int]]:
    """One cycle of the schedule: (source, which of its blocks in the cycle, slot).

    Weights need not sum to one. Each source gets at least one slot, the others by largest
    remainder; ties go to the source that comes first by name.
    """
    if not weights:
        return []
    if min(weights.values()) <= 0 or len(weights) > cycle:
        raise ValueError("weights must be positive, and no more than the slots of a cycle")
    total = sum(weights.values())
    exact = {s: w * cycle / total for s, w in weights.items()}
    slots = {s: max(1, math.floor(x)) for s, x in exact.items()}
    by_need = sorted(exact, key=lambda s: (slots[s] - exact[s], s))
    while (missing := cycle - sum(slots.values())) > 0:
        for source in by_need[:missing]:
            slots[source] += 1
    while sum(slots.values()) > cycle:
        slots[max(slots, key=lambda s: (slots[s] - exact[s] if slots[s] > 1 else -1, s))] -= 1

    waiting = [(0, s, 0) for s in slots]  # release, source, block
    heapq.heapify(waiting)
    due: list[tuple[int, str, int]] = []
    plan = []
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(due, (-(-(block + 1) * cycle // slots[source]), source, block))
        _, source, block = heapq.heappop(due)
        plan.append((source, block, slot))
        if block + 1 < slots[source]:
            heapq.heappush(waiting, ((block + 1) * cycle // slots[source], source, block + 1))
    return plan


def text_size() -> Column:
    """Characters of the column text, one at least."""
    return F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("long")


def tempered_weights(
    docs: DataFrame, temperature: float = TEMPERATURE, size: Column | None = None
) -> dict[str, float]:
    """Target weights: each source's total ``size`` to the power ``temperature``.

    Below 1 this lifts small sources and holds back large ones. Weights come in whole parts of about
    ``CYCLE`` / 2, one at least, which a cycle meets exactly. The ``MAX_SOURCES`` largest are
    named; all others, and null, are one source, the empty name.
    """
    volumes = (
        docs.groupBy(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
        .agg(F.sum(text_size() if size is None else size).alias("volume"))
        .orderBy(F.desc("volume"), "source")
        .limit(MAX_SOURCES)
        .collect()
    )
    lifted = {r["source"]: max(float(r["volume"]), 1.0) ** temperature for r in volumes}
    part = 2 * sum(lifted.values()) / CYCLE
    return {source: max(1, round(weight / part)) for source, weight in lifted.items()}


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float],
    size: Column | None = None,
    block_size: int = BLOCK_CHARS,
    longest_cycle: int = CYCLE,
) -> DataFrame:
    """The rows of ``docs`` in mixed order, with the slot of their block in the column mix_slot.

    ``weights`` maps values of the column source to target weights. Null sources and those it
    doesn't name are mixed as one source "", which gets the smallest weight unless it has one. A
    source's documents come in a random but repeatable order and are cut into blocks of
    ``block_size`` (by default characters); a document belongs to the block it starts in, so a
    source is off its target by less than a block and a document. Once a source is used up, the
    others go on in their proportions. No row is dropped or repeated, empty texts count as one
    character, and all columns stay; one that is already called mix_slot is replaced.
    """
    size = text_size() if size is None else size
    named = F.coalesce(F.col("source").cast("string"), F.lit(""))
    total, others = docs.agg(F.sum(size), F.bool_or(~named.isin([*weights]))).first()
    if others:
        weights = {"": min(weights.values(), default=1.0)} | weights
    cycle = best_cycle(weights, longest_cycle)
    plan = fair_cycle(weights, cycle)
    blocks = Counter(source for source, _, _ in plan)
    slots = docs.sparkSession.createDataFrame(
        [(source, block, blocks[source], slot) for source, block, slot in plan],
        f"`{SOURCE}` string, `{BLOCK}` long, `{BLOCKS}` int, `{SLOT}` int",
    )
    sized = docs.withColumns(
        {
            SOURCE: F.when(named.isin([*weights]), named).otherwise(""),
            SIZE: size,
            TURN: F.xxhash64(*(docs[c] for c in docs.columns)),
        }
    )
    # One source may hold most of the rows, so its running size is summed in two steps: chunk by
    # chunk and within each chunk. There are about as many chunks as thousands of units in each.
    sized = sized.withColumn(CHUNK, F.pmod(TURN, F.lit(math.isqrt((total or 0) // 1000) + 1)))
    earlier_chunks = Window.partitionBy(SOURCE).orderBy(CHUNK).rowsBetween(UNBOUNDED, -1)
    earlier_rows = Window.partitionBy(SOURCE, CHUNK).orderBy(TURN).rowsBetween(UNBOUNDED, -1)
    starts = (
        sized.groupBy(SOURCE, CHUNK)
        .agg(F.sum(SIZE).alias(SIZE))
        .select(SOURCE, CHUNK, F.coalesce(F.sum(SIZE).over(earlier_chunks), F.lit(0)).alias(START))
    )
    block = F.floor((F.col(START) + F.coalesce(SIZE, F.lit(0))) / block_size)
    placed = (
        sized.withColumn(SIZE, F.sum(SIZE).over(earlier_rows))
        .join(starts, [SOURCE, CHUNK])
        .withColumn(BLOCK, block)
        .join(F.broadcast(slots.select(SOURCE, BLOCKS).distinct()), SOURCE)
        .withColumn(START, F.floor(F.col(BLOCK) / F.col(BLOCKS)) * cycle)
        .withColumn(BLOCK, F.pmod(BLOCK, BLOCKS))
        .join(F.broadcast(slots.drop(BLOCKS)), [SOURCE, BLOCK])
        .withColumn("mix_slot", F.col(START) + F.col(SLOT))
        .orderBy("mix_slot", TURN)
    )
    return placed.select(*(c for c in docs.columns if c != "mix_slot"), "mix_slot")


def mix_sources_job(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, source, size and mixing slot of all documents, in mixed order."""
    docs = corpus_table(spark, path, "documents").select("doc_id", "source", text_size().alias("size"))
    size = F.col("size")
    return mix_sources(docs, tempered_weights(docs, size=size), size)
