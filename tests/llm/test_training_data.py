"""Sequence packing, hard negatives and phrases against plain versions, over small rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardledger.llm import hard_negatives, phrases, sequence_packing

DOCS = "doc_id long, text string, lang string, source string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, lang, "a") for i, t, lang in texts], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Repeated phrases and rows, odd spaces and signs, long texts, NULLs."""
    rng = random.Random(5)
    small = ["new", "York", "city", "of", "tea", "ß", "naïve", "İstanbul", "they're", "3,14"]
    rows = [(None, None, None), (1, "", "en"), (2, None, "en"), (3, " \t\n", None), (4, "one\x0btwo three <|endoftext|>", "de")]
    for i in range(5, 60):
        words = [rng.choice(small) + rng.choice(["", "", "", ",", "!?", "\t", " ", "\r\n"]) for _ in range(rng.randrange(200))]
        rows.append((i, " ".join(words), rng.choice(["en", "de", None])))
    return [*rows, rows[9], rows[9], (99, "tea city " * 5000, "en")]


def test_pieces_hold_the_tokens_of_the_whole_text(spark, texts):
    vocabulary = sequence_packing.read_vocabulary()
    plain = Tokenizer.from_buffer(vocabulary)
    plain.encode_special_tokens = True
    want = []
    for i, text, _ in texts:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, sequence_packing.END], dtype="<u4")
        want += [(i, k // 64, k, len(ids[k : k + 64]), zlib.crc32(ids[k : k + 64].tobytes())) for k in range(0, len(ids), 64)]
    pieces = sequence_packing.document_pieces(documents(spark, texts), vocabulary, capacity=64).checkpoint()
    assert sorted(map(tuple, pieces.collect()), key=repr) == sorted(want, key=repr)

    packed = sequence_packing.pack_pieces(pieces, capacity=64).collect()
    assert sorted((tuple(r)[:5] for r in packed), key=repr) == sorted(want, key=repr)
    ends = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(ends.values()) // 64) + 1


def test_the_fullest_sequence_closes_first():
    open_ = sequence_packing.OpenSequences(10, most=2)
    assert [open_.place(n) for n in (6, 7, 8, 4, 3, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (1, 7), (3, 0)]


def test_packing_an_empty_table(spark):
    pieces = sequence_packing.document_pieces(documents(spark, []), sequence_packing.read_vocabulary())
    assert sequence_packing.pack_pieces(pieces.checkpoint()).collect() == []


def plain_negatives(rows):
    held = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v):
            held[i] = (label, [int(np.floor(256 * x)) for x in v])
    out = []
    for a, (label, v) in held.items():
        if a % 5:
            continue
        order = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i) for i, (_, w) in held.items() if i != a)
        for p, positive in [(-s, i) for s, i in order if held[i][0] == label][:5]:
            near = [(-s, i) for s, i in order if held[i][0] != label and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(a, positive, k + 1, i, p, s) for k, (s, i) in enumerate(near)]
    return sorted(out)


def test_hard_negatives_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6) * 0.1 * (i % 3)).tolist(), i % 3) for i in range(150)]
    rows += [(150, [1.0] * 6, None), (151, None, 1), (152, [None] + [1.0] * 5, 1), (153, [float("nan")] * 6, 1), (None, [1.0] * 6, 1)]
    rows += [(155, [0.0] * 6, 1), (160, [], 2), (165, [2.0, 1.0], 1), (170, [1e300] * 6, 1), rows[3]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives([r for r in rows if r[0] != 170])
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def test_close_anchors_spare_each_other_most_scores():
    rng = np.random.default_rng(4)
    centres = rng.integers(-200, 200, (20, 8)) * 50
    vectors = (centres[np.arange(2000) % 20] + rng.integers(-3, 4, (2000, 8))).astype(np.int64)
    ids, labels = np.arange(2000), np.arange(2000) % 7
    every = [np.array([[-(1 << 62), 1 << 62]])] * 40
    tree = hard_negatives.AnchorTree(ids[::50], labels[::50], vectors[::50], every, 5, same_label=True)
    for at in range(0, 2000, 500):
        tree.add(ids[at : at + 500], labels[at : at + 500], vectors[at : at + 500])
    assert tree.scored < 40 * 2000 / 7
    scores = vectors[::50] @ vectors.T
    for a, _, i, score in tree.results():
        assert score == scores[a // 50, i]


def plain_collocations(rows, least):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            w = re.findall(r"[^ \t]+", piece)
            words[lang] += len(w)
            for n in range(1, 5):
                counts[lang].update(tuple(w[k : k + n]) for k in range(len(w) - n + 1))
    out = []
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            around = [b for q, b in often.items() if len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q)))]
            if 100 * max(around, default=0) < 80 * a:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, at + 1, p.decode(), -a, l, r, words[lang], -s) for at, (s, a, p, l, r) in enumerate(sorted(found))]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, texts):
    got = phrases.collocations(documents(spark, texts), least=5)
    assert sorted(map(tuple, got.collect())) == plain_collocations(texts, 5)
    assert phrases.collocations(documents(spark, [])).collect() == []


def test_phrases_with_one_fingerprint_are_told_apart():
    segment = phrases.Segment(b"a b, a b, c d, a b, c d", phrases.RollingHash())
    firsts, hashes = segment.ngrams(2)
    found = segment.phrases(firsts, np.zeros_like(hashes), 2)
    assert sorted(zip(*found, strict=True)) == [(b"a b", 3), (b"c d", 2)]


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "SEGMENT_BYTES", 10)
    parts = list(phrases._segments([b"a bb, ccc. dddddddddddddddd eee, f", b"g", b"h" * 30]))
    assert parts == [b"a bb, ccc.", b" dddddddddddddddd eee,", b"h" * 30, b" f\ng\n"]
