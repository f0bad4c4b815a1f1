"""The corpus operators on small rows made up here, against brute force and exact round trips."""

from __future__ import annotations

import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from shoptrail.llm import html_text, licenses, mixing, packing, simhash, text_quality, token_counts, toxicity
from shoptrail.llm.labelled import held_out

SCHEMA = "doc_id long, text string, source string, row string, words string, label int, size int"


def corpus(spark, texts, source="a"):
    """Documents with columns whose names could clash with working columns."""
    rows = [(i, t, source, "r", "w", 7, 8) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts():
    """Invented word salad with exact copies, near copies, odd white space and a very long text."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(3, 400))) for _ in range(60)]
    texts += texts[:10] + [t + " end" for t in texts[:15]]
    texts += [None, "", "", " ", "a", "A  b\n c", "　x y", "MIT License", "word " * 9000]
    return texts


def empty(spark):
    return corpus(spark, [])


@pytest.fixture(scope="module")
def docs(spark):
    return corpus(spark, made_up_texts())


def test_packing_round_trip(spark, docs):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    rows = packing.pack_documents(docs, packing.default_ranks()).collect()
    lengths = Counter()
    for r in rows:
        lengths[r.doc_id] += r.length
    for doc_id, text in enumerate(made_up_texts()):
        assert lengths[doc_id] == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= packing.CAPACITY
    assert packing.pack_documents(empty(spark), packing.default_ranks()).count() == 0


def test_sequences_keep_the_stored_order(spark, docs, tmp_path):
    repeated = docs.union(docs.where("doc_id < 20")).withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id")))
    repeated.repartition(3).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    order = stored.select("text", "_metadata.file_name", "_metadata.row_index").collect()
    order = sorted(order, key=lambda r: (r.file_name, r.row_index))
    found = packing.pack_in_order(stored, packing.default_ranks())
    plain = packing.pack_documents(stored, packing.default_ranks())
    assert found.schema == plain.schema
    rows, columns = found.collect(), ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert Counter(map(repr, found.select(*columns).collect())) == Counter(map(repr, plain.select(*columns).collect()))
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= packing.CAPACITY
    assert len(filled) == plain.select("sequence_id").distinct().count()
    tokenizer = packing.BatchTokenizer.load(packing.default_ranks())
    first_pieces = []
    for r in order:
        (ids,) = tokenizer.encode(pa.array([r.text], pa.string()))
        ids = np.append(ids, np.uint32(packing.END_ID))
        cut = (len(ids) - 1) % packing.CAPACITY + 1
        first_pieces += [zlib.crc32(ids[max(0, end - packing.CAPACITY) if end > cut else 0 : end])
                         for end in range(cut, len(ids) + 1, packing.CAPACITY)]
    openers = iter(first_pieces)
    # every sequence's first piece comes later in the stored order than that of the sequence before
    assert all(r.ids_crc32 in openers for r in sorted(rows, key=lambda r: r.sequence_id) if r.offset == 0)
    spark.createDataFrame([], stored.schema).write.parquet(str(tmp_path / "none"))
    assert packing.pack_in_order(spark.read.parquet(str(tmp_path / "none")), packing.default_ranks()).count() == 0


def test_packed_ids_are_the_tokenizers_own(spark):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = ["see <|endoftext|> here", "<|endoftext|>", "a<|endoftext|><|endoftext|> b ", "<|endof text|>", None, "a  b"]
    rows = packing.pack_documents(corpus(spark, texts + texts), packing.default_ranks()).collect()
    for r in rows:
        ids = tokenizer.encode((texts + texts)[r.doc_id] or "", add_special_tokens=False).ids + [packing.END_ID]
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4")))
    assert len(rows) == 2 * len(texts)


def test_best_fit_matches_one_by_one():
    pick = random.Random(1)
    for _ in range(50):
        capacity = pick.randint(3, 60)
        sizes = [pick.randint(1, capacity) for _ in range(pick.randint(0, 200))]
        bins: list[int] = []
        for size in sorted(sizes, reverse=True):
            fitting = [(room, i) for i, room in enumerate(bins) if room >= size]
            if fitting:
                bins[min(fitting)[1]] -= size
            else:
                bins.append(capacity - size)
        runs = packing.best_fit_decreasing(Counter(sizes), capacity)
        used, seen = Counter(), Counter(sizes)
        for size, count in seen.items():
            own = runs[runs[:, 0] == size]
            for i in range(count):
                _, first, per_bin, first_bin, _ = own[np.searchsorted(own[:, 1], i, "right") - 1]
                used[first_bin + (i - first) // per_bin] += size
        assert sorted(used.values()) == sorted(capacity - room for room in bins)


def test_near_copy_groups_match_brute_force(spark, docs):
    prints = [simhash.fingerprint(t) & (2**64 - 1) for t in made_up_texts()]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    rows = simhash.near_copy_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))
    }
    kept = simhash.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.near_copy_groups(empty(spark)).count() == 0


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    for i in range(64):
        for j in range(64):
            assert any(not (m >> i) & 1 and not (m >> j) & 1 for m in masks)


def test_licenses(spark):
    notice = next(t for t, label in licenses.NOTICES.items() if label == "bsd")
    changed = notice.replace("forms", "kinds")
    texts = ["The MIT License. mit-license", f"x {changed} y", "GNU General Public License", None, "mit"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(corpus(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word) == (5, 2, 1, 3)
    assert (rows[1].labels, rows[1].base_labels, rows[1].n_base) == ("bsd", "", 0)
    assert rows[2].base_labels == "gpl" and rows[2].score == 1
    assert [(rows[i].n_base, rows[i].labels, rows[i].first_word) for i in (3, 4)] == [(0, "", None)] * 2
    assert licenses.scan_licenses(empty(spark)).count() == 0


def test_fair_cycle_stays_within_one_block():
    for weights in ({"a": 1, "b": 2, "c": 7.3}, {str(i): i + 0.1 for i in range(40)}, {"a": 999, "b": 1}):
        plan = mixing.fair_cycle(weights)
        share, done = Counter(s for s, _, _ in plan), Counter()
        for source, block, slot in plan:
            assert block == done[source]
            done[source] += 1
            assert all(abs(done[s] - n * (slot + 1) / len(plan)) < 1 for s, n in share.items())


def test_mixing_holds_the_given_weights_over_many_cycles(spark):
    weights = {"a": 1, "b": 2, "c": 7.3, "rare": 0.05}
    rows = [(source, "x") for source, w in weights.items() for _ in range(round(w * 400))]
    docs = spark.createDataFrame(rows, "source string, text string")
    mixed = mixing.mix_sources(docs, weights, block_size=1, longest_cycle=500).collect()
    assert mixed[-1].mix_slot == len(rows) - 1  # no slot is left empty
    total, done = sum(weights.values()), Counter()
    for n, row in enumerate(mixed, 1):
        done[row.source] += 1
        assert all(abs(done[s] - n * w / total) < 1 for s, w in weights.items())


def test_mixing_keeps_every_row(spark, docs):
    both = docs.union(corpus(spark, made_up_texts()[:30], None)).union(docs.limit(5))
    mixed = mixing.mix_sources(both, mixing.tempered_weights(both), block_size=500)
    rows = mixed.collect()
    assert [r.mix_slot for r in rows] == sorted(r.mix_slot for r in rows)
    assert Counter(map(repr, mixed.drop("mix_slot").collect())) == Counter(map(repr, both.collect()))
    assert mixing.mix_sources(empty(spark), {}).count() == 0


def test_piece_counts_match_a_unigram_tokenizer(spark, docs):
    path = f"{os.environ['TOKENIZER_DIR']}/{token_counts.VOCABULARY_FILE}"
    pieces = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256))]
    pieces += token_counts.ranked_vocabulary(path)
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_pieces(docs, path).collect()}
    assert counts == {
        i: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        for i, t in enumerate(made_up_texts())
    }


def test_main_text(spark):
    page = (  # an invented page with an unclosed tag and an advert inside the article
        "<html><head><title>t</title></head><body><nav><a>Home</a></nav><article><h1>A &amp; B</h1>"
        "<p><b>One  two\nthree.<br><p>Four five six.</p><div class='ad'>Buy now</div><p>Seven</p>"
        "<script>x='</p>'</script></article><div class=comments><p>I disagree with all of it</p></div>"
        "<footer>&copy; me</footer></body></html>"
    )
    bare = re.sub("</?article>", "", page)
    rows = [(i, "u", p) for i, p in enumerate([page, bare, None, "", "just text"])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = html_text.extract_main_text(pages, html_text.word_scores(pages)).collect()
    text = "A & B\nOne two three.\nFour five six.\nSeven"
    assert [r.text for r in found] == [text, text, "", "", "just text"]
    assert [r.n_chars for r in found] == [len(r.text) for r in found]


@pytest.mark.parametrize("names", ["content has-sidebar", "post comments-open", "promoted-story", "content"])
def test_articles_stay_whatever_their_element_is_called(names):
    # Made-up pages: the article's own element has a name that sounds like something else.
    story = "".join(f"<p>Paragraph {i} of the story goes on.</p>" for i in range(9))
    remarks = "<div class='comments'>" + "<p>I have a lot to say about this.</p>" * 30 + "</div>"
    side = "<div class='sidebar left'><p>Most read this week</p></div>"
    page = f"<body><div class='banner'><h1>Daily</h1></div><div class='{names}'><h1>Title</h1>{story}</div>{side}"
    expected = "\n".join(["Title", *(f"Paragraph {i} of the story goes on." for i in range(9))])
    scores = {"": 1.0}
    assert html_text.main_text(page, scores) == expected
    if names != "promoted-story":
        assert html_text.main_text(page + remarks, scores) == expected


def test_maximal_passages_match_brute_force():
    pick = random.Random(3)
    for _ in range(300):
        n = pick.randint(1, 12)
        places = sorted(pick.sample(range(n), pick.randint(0, n)))
        scores = [pick.choice([0.5, 1.0, 2.5]) for _ in places]
        line = [dict(zip(places, scores)).get(i, -0.75) for i in range(n)]
        found = toxicity.maximal_passages(places, scores, -0.75)
        best = max((sum(line[a : b + 1]) for a in range(n) for b in range(a, n)), default=0)
        assert max((s for *_, s in found), default=0) == pytest.approx(max(best, 0))
        for first, last, score in found:
            assert score == pytest.approx(sum(line[first : last + 1]))


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(toxicity.score_toxicity_job, "toxic", 0.95), (text_quality.score_quality_job, "quality", 0.95)],
)
def test_held_out_accuracy(spark, data_root, job, label, threshold):
    path = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{path}/labels.parquet")
    rows = job(spark, path).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert len(rows) > 500
    assert sum(a == b for a, b in rows) / len(rows) > threshold


def test_models_without_labels_score_everything(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    model = toxicity.fit_toxicity(docs, labels)
    assert toxicity.drop_toxic(docs, model).count() == docs.count()
    assert text_quality.keep_good(docs, text_quality.fit_quality(docs, labels)).count() == docs.count()


def test_toxic_words_of_several_vocabularies_are_learned(spark, data_root):
    """Held-out toxic texts are caught although each wording occurs in a quarter of the texts only. The
    wordings are made up by moving every letter some places on in the alphabet."""
    path, letters = str(data_root / "sf0.1"), string.ascii_lowercase
    docs = spark.read.parquet(f"{path}/documents.parquet")
    wording = F.col("text")
    for i in range(1, 4):
        moved = letters[5 * i :] + letters[: 5 * i]
        other = F.translate(F.lower("text"), letters, moved)
        wording = F.when(F.pmod(F.xxhash64("doc_id"), F.lit(4)) == i, other).otherwise(wording)
    docs = docs.withColumn("text", wording)
    labels = spark.read.parquet(f"{path}/labels.parquet")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where(held_out())
    rows = scored.join(labels, "doc_id").select("toxic", F.col("score") >= toxicity.THRESHOLD).collect()
    caught = [found for toxic, found in rows if toxic]
    kept = [not found for toxic, found in rows if not toxic]
    assert len(caught) > 50
    assert sum(caught) > 0.8 * len(caught)
    assert sum(kept) > 0.99 * len(kept)


def test_copies_of_a_text_count_once(spark):
    pick = random.Random(2)
    base = [" ".join(pick.choices(["".join(pick.choices("abcdefgh", k=4)) for _ in range(900)], k=80)) for _ in range(9)]
    near = [text.replace(text.split()[40], "other", 1) for text in base for _ in range(30)]
    texts = spark.createDataFrame([*enumerate(base + near)], "doc_id long, text string")
    kept = toxicity.without_copies(texts).collect()
    assert 9 <= len(kept) <= 12
    assert toxicity.without_copies(texts.limit(0)).count() == 0


def test_every_labelled_document_is_compared():
    kinds = pd.DataFrame({"label": [1] * 90 + [0] * 10, "values": [[float(i)] for i in range(90)] + [[i * 1000.0] for i in range(10)]})
    differences = [d[0] for d in text_quality.paired(kinds)["difference"]]
    assert len(differences) == 5 * len(kinds)
    counts = Counter(d % 1000 for d in differences)
    assert len(counts) == 90
    assert min(counts.values()) >= 5
    assert text_quality.paired(kinds[:90]).empty
