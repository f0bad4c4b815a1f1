"""Phrases whose words stand together more often than their parts alone explain.

The texts are split into words once and saved as numbers, by frequency within some million words. Phrases
are then counted one length after the other, as pairs of numbers. Pairs are split into tiles of the number
plane: crowded tiles, which lie where both words are frequent, are counted in a table addressed by the
pair itself, all others by sorting. Pairs are numbered in their turn, so that a phrase of three words is a
pair again, and so on. A phrase is counted only if both phrases that it consists of but for one word are
frequent in the whole corpus; tasks know those from a bit field of fixed size, which lets a few others
pass but misses none.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.tables import corpus_table
from shoptrail.session import checkpointed

LONGEST = 4
MIN_COUNT = 30
TOP = 2_000
# A phrase goes if this many percent of its occurrences lie in one longer phrase.
COVERED = 80
SCORE_UNIT = 2_000_000
# Words that a task counts before it passes the counts on.
WORDS_AT_ONCE = 1_000_000
# Characters of a word and the blank after it, on average.
WORD_LENGTH = 6
# Width of a tile, and how many pairs make it crowded.
TILE = 1024
CROWDED = TILE * TILE // 16
# Bits of the field of frequent phrases, and of the pieces it comes in.
FIELD_BITS = 1 << 26
PIECE_BITS = 1 << 15

_END = ord("\n")
_PREPARED = bytes.maketrans(
    string.ascii_uppercase.encode() + b".,;:!?\x0b\x0c\r", string.ascii_lowercase.encode() + b"\n" * 9
)


def numbered_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The different words of ``texts``, the most frequent first, and all words as numbers into these,
    with -1 after each piece between punctuation marks."""
    data = np.frombuffer("\n".join([*texts, ""]).encode().translate(_PREPARED), dtype=np.uint8)
    blank = (data == ord(" ")) | (data == ord("\t")) | (data == _END)
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    ends = np.flatnonzero(blank & ~np.append(True, blank[:-1]))
    found = pa.Array.from_buffers(
        pa.large_binary(), len(starts),
        [None, pa.py_buffer(np.append(0, np.cumsum(ends - starts))), pa.py_buffer(data[~blank])],
    ).dictionary_encode()
    words = found.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(words), kind="stable")
    rank = np.empty(len(by_frequency), dtype=np.int32)
    rank[by_frequency] = np.arange(len(rank))
    pieces = np.searchsorted(np.flatnonzero(data == _END), starts)
    last = np.flatnonzero(np.diff(pieces, append=-1))
    return found.dictionary.take(pa.array(by_frequency)), np.insert(rank[words], last + 1, -1)


def count_pairs(first: np.ndarray, second: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs, as sorted codes ``first * width + second``, and how often each occurs."""
    codes = first.astype(np.int64) * width + second
    across = width // TILE + 1
    tiles = (first // TILE).astype(np.int64) * across + second // TILE
    crowded = np.flatnonzero(np.bincount(tiles) >= CROWDED) if len(tiles) else []
    found, counts, rest = [], [], np.ones(len(codes), dtype=bool)
    for tile in crowded:
        inside = tiles == tile
        rest &= ~inside
        table = np.bincount(first[inside] % TILE * TILE + second[inside] % TILE)
        places = np.flatnonzero(table)
        row, column = divmod(int(tile), across)
        found.append((row * TILE + places // TILE) * width + column * TILE + places % TILE)
        counts.append(table[places])
    sparse = np.unique(codes[rest], return_counts=True)
    found, counts = np.concatenate([*found, sparse[0]]), np.concatenate([*counts, sparse[1]])
    order = np.argsort(found)
    return found[order], counts[order]


def word_codes(words: list[bytes], language: str) -> np.ndarray:
    """64-bit hashes of ``words`` in ``language``."""
    import xxhash

    start = language.encode() + b" "
    return np.array([xxhash.xxh64_intdigest(start + word) for word in words], dtype=np.uint64)


def longer_codes(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The codes of phrases that add a word each, given the codes of what comes before and of the words."""
    return codes * np.uint64(0x9E3779B97F4A7C15) + words


def phrase_counts(
    words: np.ndarray, names: pa.Array, size: int, fields: list[np.ndarray], language: str
) -> tuple[pa.Array, np.ndarray]:
    """The phrases of ``size`` words in ``words`` (numbers into ``names``, and -1 between pieces) that
    may be frequent, and their counts. ``fields`` mark the frequent phrases of each smaller size."""
    if size == 1:
        return names, np.bincount(words[words >= 0], minlength=len(names))
    of_words = word_codes(names.to_pylist(), language)
    # Whether a frequent phrase of so many words starts at each place, and its code.
    frequent = np.append(marked(of_words, fields[0]), False)[words]
    codes = of_words = np.append(of_words, np.uint64(0))[words]
    for length in range(2, size):
        codes = longer_codes(codes[:-1], of_words[length - 1 :])
        frequent = frequent[:-1] & frequent[1:] & marked(codes, fields[length - 1])
    places = np.flatnonzero(frequent[:-1] & frequent[1:])

    width, phrases, parts = len(names), words[places], []  # parts: what the phrases of each size consist of
    for length in range(2, size):
        pairs, phrases = np.unique(
            phrases.astype(np.int64) * width + words[places + length - 1], return_inverse=True
        )
        parts.append(np.divmod(pairs, width))
    pairs, counts = count_pairs(phrases, words[places + size - 1], width)
    parts.append(np.divmod(pairs, width))

    chosen, columns = np.arange(len(counts)), []
    for heads, tails in reversed(parts):
        columns.append(names.take(pa.array(tails[chosen])))
        chosen = heads[chosen]
    columns.append(names.take(pa.array(chosen)))
    return pc.binary_join_element_wise(*reversed(columns), b" "), counts


def marked(codes: np.ndarray, field: np.ndarray) -> np.ndarray:
    """Which of the phrases with these ``codes`` have their bit set in ``field``."""
    bits = codes & np.uint64(FIELD_BITS - 1)
    return (field[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1


def field_of(phrases: DataFrame) -> np.ndarray:
    """A bit field with the bits of all ``phrases`` (lang, phrase) of one size set."""

    def coded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for language, own in frame.groupby("lang")["phrase"]:
                codes, *rest = (
                    word_codes([*column], language)
                    for column in zip(*(phrase.encode().split(b" ") for phrase in own), strict=True)
                )
                for words in rest:
                    codes = longer_codes(codes, words)
                yield pd.DataFrame({"bit": (codes & np.uint64(FIELD_BITS - 1)).astype(np.int64)})

    pieces = (
        phrases.select("lang", "phrase")
        .mapInPandas(coded, "bit long")
        .select(F.floor(F.col("bit") / PIECE_BITS).alias("piece"), (F.col("bit") % PIECE_BITS).alias("bit"))
        .groupBy("piece")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    field = np.zeros(FIELD_BITS // 8, dtype=np.uint8)
    for piece, bits in pieces:
        start = piece * PIECE_BITS // 8
        field[start : start + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return field


def packed(data: bytes | np.ndarray) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def unpacked(data: pa.BinaryScalar) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(data.as_buffer()), "zstd").read()


def numbered_texts(docs: DataFrame) -> DataFrame:
    """The texts of ``docs``, many to a row: lang, names (their different words, the most frequent first,
    each with a line end) and words (as 32-bit numbers into names, with -1 after each piece), both packed."""

    def row(language: str, texts: list[str]) -> pa.RecordBatch:
        names, words = numbered_words(texts)
        return pa.RecordBatch.from_pydict(
            {"lang": pa.array([language], pa.string()),
             "names": pa.array([packed(b"\n".join([*names.to_pylist(), b""]))], pa.binary()),
             "words": pa.array([packed(words)], pa.binary())}
        )

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[str]] = defaultdict(list)
        length: Counter[str] = Counter()
        at_once = WORDS_AT_ONCE * WORD_LENGTH
        for batch in batches:
            for language, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held[language].append(text)
                length[language] += len(text) + 1
                if length[language] >= at_once:
                    yield row(language, held.pop(language))
                    del length[language]
            # Rare languages wait for more texts, unless there are many of them.
            if length.total() >= 4 * at_once:
                yield from map(row, held.keys(), held.values())
                held.clear()
                length.clear()
        yield from map(row, held.keys(), held.values())

    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string")
    ).where(F.col("text").isNotNull())
    return texts.mapInArrow(numbered, "lang string, names binary, words binary")


def count_phrases(texts: DataFrame, size: int, fields: list[np.ndarray]) -> DataFrame:
    """lang, phrase and count of the phrases of ``size`` words in numbered ``texts`` that may be frequent."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, names, words in zip(*batch.columns, strict=True):
                phrases, found = phrase_counts(
                    np.frombuffer(unpacked(words), dtype=np.int32),
                    pa.array(unpacked(names).split(b"\n")[:-1], pa.binary()), size, fields, language.as_py(),
                )
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.repeat(language, len(phrases)),
                     "phrase": phrases.cast(pa.string()),
                     "count": pa.array(found, pa.int64())}
                )

    parts = texts.mapInArrow(counted, "lang string, phrase string, count long")
    return parts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def mine_collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language of ``docs`` (lang, text).

    Words are separated by blanks and tabs, with A-Z in lower case, and no phrase goes across a
    punctuation mark or line end. A phrase that occurs ``min_count`` times or more is cut where that
    gives the lowest score: a million if its two parts never occur apart, less the more often they do.
    Phrases that mostly occur inside one longer phrase are left out.

    Returns lang, rank (from 1), phrase, a (its count), l and r (the counts of its two parts), n (all
    words of the language) and score. Ties go to the more frequent phrase, then by the phrase's bytes.
    Null texts are empty, a null language is ``und``, repeated rows count as often as they occur, and
    other columns are ignored.
    """
    texts = checkpointed(numbered_texts(docs))
    words = checkpointed(count_phrases(texts, 1, []))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    levels = [checkpointed(words.where(F.col("count") >= min_count))]
    fields: list[np.ndarray] = []
    for size in range(2, longest + 1):
        fields.append(field_of(levels[-1]))
        levels.append(checkpointed(count_phrases(texts, size, fields).where(F.col("count") >= min_count)))
    known = levels[0]
    for level in levels[1:]:
        known = known.union(level)
    found = known.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    cuts = found.select(
        "lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    ).select(
        "lang", "phrase", "a", "cut",
        part(F.lit(1), F.col("cut")).alias("left"),
        part(F.col("cut") + 1, size - F.col("cut")).alias("right"),
    )
    # Whole numbers of up to 38 digits, so that no product overflows.
    score = F.expr(
        f"CAST(a AS DECIMAL(19, 0)) * {SCORE_UNIT} div (CAST(l AS DECIMAL(19, 0)) + CAST(r AS DECIMAL(19, 0)))"
    )
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    )
    starts = F.sequence(F.lit(1), size - 1)
    inner = F.flatten(
        F.transform(
            starts,
            lambda i: F.transform(
                F.sequence(F.lit(2), F.least(size - 1, size - i + 1)),
                lambda n: F.array_join(F.slice("words", i, n), " "),
            ),
        )
    )
    longer = (
        found.where(size > 2)
        .select("lang", "count", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("in_longer"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .where(F.col("in_longer").isNull() | (100 * F.col("in_longer") < COVERED * F.col("a")))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def mine_collocations_job(spark: SparkSession, path: str) -> DataFrame:
    """The best phrases of each language among all documents."""
    return mine_collocations(corpus_table(spark, path, "documents"))
