"""Count the subword pieces of texts under a unigram vocabulary, without building the pieces.

For each word an Aho-Corasick automaton lists all vocabulary pieces that end at each character,
and a Viterbi pass keeps only the best score and its number of pieces. Pieces never cross a word
border, so a text's count is the sum over its words.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.tables import corpus_table

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
# How much less than the rarest piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
# Words whose count each Python worker remembers.
REMEMBERED_WORDS = 500_000


@functools.cache
def ranked_vocabulary(path: str) -> tuple[tuple[str, float], ...]:
    """The pieces of a sentencepiece model file that keeps them by frequency, with the log
    frequency that Zipf's law gives their rank. Byte and control pieces are left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    ]
    return tuple((piece, -math.log(rank + 2)) for rank, piece in enumerate(pieces))


class PieceCounter(dict):
    """Counts pieces as a unigram tokenizer does whose words start with ``WORD_START``.

    The tokenizer's tie rules hold: of equal scores that end at one character the longest last
    piece wins, and a character outside the vocabulary counts as its UTF-8 bytes.
    """

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        import ahocorasick

        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def count(self, text: str) -> int:
        """The number of pieces of ``text``; 0 if it is empty."""
        if not text:
            return 0
        text = text.replace(WORD_START, " ")
        words = text.split(" ")
        return sum(map(self.__getitem__, words[1:] if text[0] == " " else words))

    def __missing__(self, word: str) -> int:
        count = self._viterbi(WORD_START + word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = count
        return count

    def _viterbi(self, word: str) -> int:
        best = [0.0] + [-math.inf] * len(word)
        pieces = [0] * (len(word) + 1)
        done = 0
        for last, (length, score) in self.matches.iter(word):
            if last >= done:
                done = self._unknown_up_to(last, done, word, best, pieces)
            total = best[last + 1 - length] + score
            # Matches at one end come longest first, so a tie keeps the longest.
            if total > best[last + 1]:
                best[last + 1] = total
                pieces[last + 1] = pieces[last + 1 - length] + 1
        self._unknown_up_to(len(word), done, word, best, pieces)
        return pieces[-1]

    def _unknown_up_to(self, stop: int, done: int, word: str, best: list, pieces: list) -> int:
        """Close the ends ``done`` to ``stop``, whose matches are all seen, with single characters
        outside the vocabulary where that scores higher."""
        for at in range(max(done - 1, 0), stop):
            if word[at] not in self.single and best[at] + self.unknown > best[at + 1]:
                best[at + 1] = best[at] + self.unknown
                pieces[at + 1] = pieces[at] + len(word[at].encode())
        return stop + 1


@functools.cache
def _counter(vocabulary_path: str) -> PieceCounter:
    return PieceCounter(ranked_vocabulary(vocabulary_path))


def count_pieces(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Pieces of every document of ``docs`` (doc_id, text) under the vocabulary of a model file.

    Returns doc_id, n_chars and n_tokens, one row per document. Null and empty texts have none;
    repeated rows and null ids come out as they came in; other columns are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary_path)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(map(len, texts), pa.int64()),
                    pa.array(map(counter.count, texts), pa.int64()),
                ],
                names=["doc_id", "n_chars", "n_tokens"],
            )

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return slim.mapInArrow(counted, "doc_id long, n_chars long, n_tokens long")


def count_pieces_job(spark: SparkSession, path: str) -> DataFrame:
    """Pieces of all documents, with the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_pieces(corpus_table(spark, path, "documents"), vocabulary_path)
