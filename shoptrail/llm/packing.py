"""Pack tokenized documents into training sequences by best-fit decreasing.

A best-fit-decreasing packing depends only on how many pieces there are of each length, and a
piece has at most ``capacity`` tokens. So the executors tokenize the texts and count lengths,
the driver packs that histogram (at most ``capacity`` rows, however large the corpus), and the
executors look up every piece's place. The result is the packing of the whole corpus at once,
not of separate shards.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm.tables import corpus_table
from shoptrail.session import checkpointed

CAPACITY = 1024
END_ID = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How byte-level vocabularies of this family split a text before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
PLACED_COLUMNS = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, "
    "sequence_id long, offset long"
)

class BatchTokenizer:
    """Token ids of many texts at once, each distinct word encoded only once.

    ``ranks_path`` names a byte-level vocabulary as ranks. Its split pattern never joins text
    across a single space between two words, so a text's ids are those of its words, each taken
    with the space before it; and only the first id of such a word starts with a space. Texts with
    other white space next to a space are encoded whole. Tokens added to the vocabulary, such as end
    marks, are only known to the tokenizer file beside the ranks, which encodes the texts that hold any.
    """

    def __init__(self, ranks_path: str):
        self.full = Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json")
        self.added = [token.content for token in self.full.get_added_tokens_decoder().values()]
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.opens_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.opens_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        split = pc.split_pattern(pc.fill_null(texts, ""), " ")
        bounds = split.offsets.to_numpy()
        coded = split.values.dictionary_encode()
        at, words = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        uneven = np.array([not w or w[0].isspace() or w[-1].isspace() for w in words], dtype=bool)
        ids, first, count = self._word_ids(words, uneven)
        whole = np.logical_or.reduceat(np.append(uneven[at], False), bounds[:-1]) if len(at) else []
        marked = np.zeros(len(texts), dtype=bool)
        for token in self.added:
            marked |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        out = []
        for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if marked[i]:
                out.append(np.array(self.full.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4"))
                continue
            if whole[i]:
                out.append(np.array(self.encoding.encode_ordinary(texts[i].as_py() or ""), "<u4"))
                continue
            own = at[low + 1 : high]
            counts = count[own]
            # where each word's ids lie in ``ids``, less where they go
            shift = np.repeat(first[own] - np.cumsum(counts) + counts, counts)
            head = np.array(self.encoding.encode_ordinary(words[at[low]]), "<u4")
            out.append(np.concatenate([head, ids[shift + np.arange(len(shift))]]))
        return out

    @classmethod
    @functools.cache
    def load(cls, ranks_path: str) -> BatchTokenizer:
        """The tokenizer of ``ranks_path``, read once per Python worker."""
        return cls(ranks_path)

    def _word_ids(self, words: list[str], uneven: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ids of all even words in a row; for each word, where they begin and how many."""
        even = [w for w, odd in zip(words, uneven, strict=True) if not odd]
        ids = np.array(self.encoding.encode_ordinary("".join([" " + w for w in even])), "<u4")
        starts = np.flatnonzero(self.opens_word[ids])
        first, count = np.zeros((2, len(words)), dtype=np.int64)
        first[~uneven] = starts
        count[~uneven] = np.diff(np.append(starts, len(ids)))
        return ids, first, count


def tokenized_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document of ``docs`` (doc_id, text), kept in the shared folder.

    A document is its ids and the end id; a null text is an empty one. Only documents longer than
    ``capacity`` are cut, with the shorter piece first. ``part`` and ``nth`` number the pieces of
    one length: the task that made the piece, and how many of that length it had made before.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        tokenizer = BatchTokenizer.load(ranks_path)
        made = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"]), strict=True):
                ids = np.append(ids, np.uint32(END_ID))
                start, length, piece = 0, (len(ids) - 1) % capacity + 1, 0
                while start < len(ids):
                    crc = zlib.crc32(ids[start : start + length])
                    rows.append((doc_id, piece, start, length, crc, part, made[length]))
                    made[length] += 1
                    start, length, piece = start + length, capacity, piece + 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
            )

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
         ("length", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64())]
    )
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return checkpointed(slim.mapInArrow(cut, PIECE_COLUMNS))


class OpenBins:
    """How many bins are open at each remaining capacity, with a segment tree over capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.groups: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first_bin: int, bins: int) -> None:
        """Open ``bins`` bins, numbered from ``first_bin``, with ``room`` left in each."""
        if room and bins:
            self.groups.setdefault(room, []).append((first_bin, bins))
            self._count(room, bins)

    def take(self, room: int) -> tuple[int, int]:
        """Remove a run of bins with exactly ``room`` left: its first number and its size."""
        first_bin, bins = self.groups[room].pop()
        self._count(room, -bins)
        return first_bin, bins

    def tightest(self, length: int) -> int:
        """The smallest remaining capacity of an open bin that holds ``length``; 0 if none does."""
        node = self.leaves + length
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return 0

    def _count(self, room: int, bins: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += bins
            node //= 2


def best_fit_decreasing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length, longest first, each in the tightest bin.

    Pieces of one length are interchangeable and are placed in runs. A run is a row (length,
    first, per_bin, bin, offset): piece number ``first + i`` of that length goes to sequence
    ``bin + i // per_bin`` at ``offset + i % per_bin * length``. Rows are sorted by length and
    first. Their number depends on the capacity, not on the number of pieces.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    bins = OpenBins(capacity)
    next_bin = 0
    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            room = bins.tightest(length)
            if room:
                first_bin, n = bins.take(room)
            else:
                room, first_bin = capacity, next_bin
                n = -(-(total - placed) // (capacity // length))
                next_bin += n
            per_bin = room // length  # a bin stays the tightest one until the length no longer fits
            full = min(n, (total - placed) // per_bin)
            rest = min(total - placed - full * per_bin, per_bin - 1) if full < n else 0
            runs.append((length, placed, per_bin, first_bin, capacity - room))
            placed += full * per_bin + rest
            bins.add(room - per_bin * length, first_bin, full)
            if rest:
                bins.add(room - rest * length, first_bin + full, 1)
            bins.add(room, first_bin + full + bool(rest), n - full - bool(rest))
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns a row per piece: doc_id, piece, start (the document's ids before it), length,
    ids_crc32 (of its little-endian 32-bit ids), sequence_id, and offset in that sequence, without
    gaps. Null and empty texts are a lone end id; repeated rows are packed as often as they come;
    a null doc_id stays null; an empty table gives no rows. Other columns are ignored.
    """
    pieces = tokenized_pieces(docs, ranks_path, capacity)
    by_length = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = best_fit_decreasing(by_length, capacity)
    width = max(by_length.values(), default=0) + 1
    run_keys = runs[:, 0] * width + runs[:, 1]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            number = (f["before"] + f["nth"]).to_numpy()
            length = f["length"].to_numpy()
            run = np.searchsorted(run_keys, length * width + number, side="right") - 1
            _, first, per_bin, first_bin, offset = runs[run].T
            f["sequence_id"] = first_bin + (number - first) // per_bin
            f["offset"] = offset + (number - first) % per_bin * length
            yield f.drop(columns=["part", "nth", "before"]).astype({"doc_id": "Int64"})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = (
        pieces.groupBy("length", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    return pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", "before"
    ).mapInPandas(place, PLACED_COLUMNS)


def pack_in_order(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``docs`` like :func:`pack_documents`, with sequences numbered in the order of the documents.

    ``docs`` must be read straight from files; their order is that of the files and of the rows in them. A
    sequence takes the place of its first piece, which is its longest. So the order that the documents
    were stored in carries over to the sequences, and these are as full as without it.
    """
    stored = docs.select(
        F.col("doc_id").cast("long").alias("own_id"), "text",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
    )
    # One row per file. Names differ by a number that may gain digits, so shorter ones come first.
    files = stored.groupBy("file").agg(F.max("row").alias("last")).select(
        "file",
        (F.row_number().over(Window.orderBy(F.length("file"), "file")) - 1).alias("nth_file"),
        (F.max("last").over(Window.partitionBy(F.lit(0))) + 1).alias("per_file"),
    )
    place = F.col("nth_file") * F.col("per_file") + F.col("row")
    numbered = stored.join(F.broadcast(checkpointed(files)), "file").withColumn("doc_id", place)
    packed = checkpointed(pack_documents(numbered, ranks_path, capacity))
    pieces = (packed.agg(F.max("piece")).first()[0] or 0) + 1
    order = packed.where("offset = 0").select(
        "sequence_id", (F.col("doc_id") * pieces + F.col("piece")).alias("ordered_id")
    )
    return (
        packed.join(order, "sequence_id")
        .withColumn("sequence_id", F.col("ordered_id"))
        .join(numbered.select("doc_id", "own_id"), "doc_id")
        .withColumn("doc_id", F.col("own_id"))
        .select(*packed.columns)
    )


def default_ranks() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def pack_documents_job(spark: SparkSession, path: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(corpus_table(spark, path, "documents"), default_ranks())
