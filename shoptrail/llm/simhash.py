"""Near-copies by SimHash: 64-bit fingerprints linked when few bits differ.

Candidates come from covering locality-sensitive hashing. Every bit position gets a non-zero
code of ``radius + 1`` bits, and there is one table per non-zero code word; a table looks only
at the positions whose code has odd overlap with its word. Up to ``radius`` differing positions
always leave a word with even overlap to all of their codes, so every pair within the radius
agrees in at least one table: no pair is missed, unlike with random bit samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.tables import corpus_table
from shoptrail.operators.components import connected_components
from shoptrail.session import checkpointed

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Shingles whose bits are summed at once.
BLOCK = 50_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer.

    Words are separated by ASCII white space, after A-Z are put in lower case. A bit is set if it
    is set in more than half of the XXH64 hashes of the word shingles, repeats included. A text
    with fewer words is one shingle; a text without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    totals = np.zeros(BITS, dtype=np.int64)
    for at in range(0, count, BLOCK):
        some = words[at : min(at + BLOCK, count) + shingle_words - 1]
        shingles = zip(*(some[i:] for i in range(min(shingle_words, len(some)))), strict=False)
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), SEED) for s in shingles])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, BITS)
        totals += bits.sum(axis=0, dtype=np.int32)
    packed = np.packbits(2 * totals > count)
    return int(packed.view(">i8")[0])


def with_fingerprints(
    docs: DataFrame, row_key: Column, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """doc_id, row_key and fingerprint of every document, kept in the shared folder."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame.pop("text")
            frame["fingerprint"] = np.fromiter(
                (fingerprint(t, shingle_words) for t in texts), dtype=np.int64, count=len(texts)
            )
            yield frame.astype({"doc_id": "Int64"})

    slim = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key.alias("row_key"),
        F.col("text").cast("string").alias("text"),
    )
    return checkpointed(
        slim.mapInPandas(hashed, "doc_id long, row_key long, fingerprint long")
    )


def covering_masks(radius: int) -> list[int]:
    """Bit masks, as signed 64-bit integers, of which every ``radius`` positions miss one."""
    codes = (1 << (radius + 1)) - 1
    masks = []
    for word in range(1, codes + 1):
        mask = sum(1 << i for i in range(BITS) if (i % codes + 1 & word).bit_count() % 2)
        masks.append(_signed(mask))
    return masks


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) that connect the distinct ``fingerprint`` values within ``max_distance`` bits.

    Two near values share a bucket of some covering table, so they differ only in bits which that
    table ignores. Inside each bucket, every value is sent to all numbers that it reaches by
    flipping up to half of ``max_distance`` ignored bits: for an even distance, two values are near
    exactly if they meet at such a number, and those that meet are linked to the smallest. No list
    of pairs is written, and how many values can meet depends on the distance alone, however full
    a bucket is.
    """
    if max_distance < 2 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits, 2 or more")
    masks = covering_masks(max_distance)
    tables = [F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
              for t, m in enumerate(masks)]
    buckets = prints.select("fingerprint", F.inline(F.array(*tables)))
    shared = checkpointed(
        buckets.groupBy("t", "key")
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low != high")
        .select("t", "key")
    )
    flips = prints.sparkSession.createDataFrame(
        [(t, flip) for t, mask in enumerate(masks) for flip in ignored_flips(mask, max_distance // 2)],
        "t int, flip long",
    )
    return (
        buckets.join(shared, ["t", "key"], "left_semi")
        .join(F.broadcast(flips), "t")
        .select("t", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("place"), "fingerprint")
        .groupBy("t", "place")
        .agg(F.collect_list("fingerprint").alias("met"))
        .where(F.size("met") > 1)
        .select(F.array_min("met").alias("a"), F.explode("met").alias("b"))
        .where("a != b")
    )


def ignored_flips(mask: int, most: int) -> list[int]:
    """All ways to flip up to ``most`` of the bits that ``mask`` leaves out, as signed numbers."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [_signed(sum(1 << i for i in some)) for n in range(most + 1) for some in combinations(free, n)]


def _grouped(hashed: DataFrame, max_distance: int) -> DataFrame:
    """The distinct fingerprints, each with the label of its group."""
    prints = checkpointed(hashed.select("fingerprint").distinct())
    labels = connected_components(near_fingerprints(prints, max_distance))
    return checkpointed(
        prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", F.coalesce("label", "fingerprint").alias("label")
        )
    )


def near_copy_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose fingerprints are linked.

    Returns a row per document: doc_id, fingerprint (16 lower-case hex digits) and component_id,
    the smallest doc_id that can be reached over links of at most ``max_distance`` differing bits.
    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows come out
    as often as they came in; a null doc_id stays null and never names a group with other ids.
    """
    hashed = with_fingerprints(docs, F.lit(None).cast("long"), shingle_words)
    groups = _grouped(hashed, max_distance)
    first = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    smallest = (
        groups.join(first, "fingerprint").groupBy("label").agg(F.min("first_id").alias("component_id"))
    )
    named = checkpointed(groups.join(checkpointed(smallest), "label").select("fingerprint", "component_id"))
    return hashed.join(named, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The rows of ``docs``, with all their columns, but one document of each group only.

    The smallest doc_id stays (a null id only if the group has no other). Of exactly repeated
    rows one stays.
    """
    key = "row key of keep_one_per_group"
    row_key = F.xxhash64(*(docs[c] for c in docs.columns))
    hashed = with_fingerprints(docs, row_key, shingle_words)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = hashed.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = (
        _grouped(hashed, max_distance)
        .join(first, "fingerprint")
        .groupBy("label")
        .agg(F.min("first").getField("row_key").alias(key))
        .select(key)
    )
    return docs.withColumn(key, row_key).join(checkpointed(kept), key, "left_semi").dropDuplicates([key]).drop(key)


def near_copy_groups_job(spark: SparkSession, path: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copy_groups(corpus_table(spark, path, "documents"))
