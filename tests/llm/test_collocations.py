"""Collocations against counting every phrase one by one, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from shoptrail.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, count int, n int"


def counted_one_by_one(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, seen in counts.items():
        found = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        rows = []
        for phrase, a in found.items():
            inside = [b for q, b in found.items() if len(q) > len(phrase)
                      and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))]
            if 100 * max(inside, default=0) >= 80 * a:
                continue
            score, _, left, right = min(
                (2_000_000 * a // (seen[phrase[:k]] + seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]])
                for k in range(1, len(phrase))
            )
            rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def made_up_rows():
    """Invented word salad with fixed phrases, odd separators, repeats and a very long text."""
    pick = random.Random(3)
    words = ["a", "B", "b", "été", "x-y", "日本", " ", "\x1f", *(f"w{i}" for i in range(60))]
    phrases = ["new york city hall", "a a a", "x-y b", "日本 été", "New  york", "new\tyork"]
    rows = []
    for i in range(300):
        parts = [pick.choice(phrases if pick.random() < 0.3 else words) for _ in range(pick.randint(0, 60))]
        text = "".join(p + pick.choice([" ", " ", "  ", ", ", ".", "\n", "\r\n"]) for p in parts)
        rows.append((text, pick.choice(["en", "en", "de", None])))
    return [*rows, *rows[:40], (None, "en"), ("", None), (" \t ", "fr"), ("la la " * 20_000, "fr")]


def test_matches_counting_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 3000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *row, "p", 1, 2) for i, row in enumerate(rows)], SCHEMA)
    found = collocations.mine_collocations(docs, min_count=8, top=50).collect()
    wanted = [*counted_one_by_one(rows, 8, 50)]
    assert len(wanted) > 60
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_splits_texts_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    texts = spark.sparkContext.parallelize([("en", "new york " * 10)] * 20, 2).map(counted)
    docs = spark.createDataFrame(texts, "lang string, text string")
    assert collocations.mine_collocations(docs).count() > 0
    assert read.value == 20


def test_crowded_and_sparse_tiles_count_alike(monkeypatch):
    made = np.random.default_rng(0).zipf(1.3, size=(2, 20_000)) % 5000
    monkeypatch.setattr(collocations, "CROWDED", 500)
    codes, counts = collocations.count_pairs(*made, 5000)
    wanted = np.unique(made[0] * 5000 + made[1], return_counts=True)
    assert (codes == wanted[0]).all() and (counts == wanted[1]).all()
