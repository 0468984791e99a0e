"""Phrases whose words occur together more often than apart, by Rabin-Karp fingerprints of all n-grams.

Documents are dealt into blocks. The job reads each block twice:

1. Numpy takes prefix sums of a polynomial over a block's text, so that the fingerprint of any word, and of any n-gram of up to
   four words, is a difference of two sums. A block sends each fingerprint once, with its count. Fingerprints that agree
   in their first bits meet in one bucket, which adds the counts up and sends the frequent ones back to the blocks they came from.
2. A block takes the occurrences of its frequent fingerprints, checks them against the text, and writes out those phrases
   only. They are then counted by their words, so that a fingerprint shared by different phrases spoils no count.

Shuffled fingerprints are 32 bits and the number of their bucket. The buckets grow in number with the text, so that chance
agreements stay rare, and each costs no more than a phrase that is counted and found to be rare.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.hashing import BASE, RollingHash, mixed
from cardledger.llm.tables import body
from cardledger.sources.feed import read_input
from cardledger.sources.workspace import shared_dir

LONGEST = 4
LEAST_COUNT = 30
# Hundredths of a phrase's occurrences that lie inside one longer phrase, from which on it is not reported.
INSIDE = 80
REPORTED = 2_000
NO_LANG = "und"

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 32 << 20
SEGMENT_BYTES = 1 << 20
VALUE_BITS = 32

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_SPACE = _BREAKS | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) - np.repeat(before - starts, lengths)


class Segment:
    """The words of some text, in lower case and one space apart, and the fingerprints of its n-grams."""

    def __init__(self, text: bytes, rolling: RollingHash):
        raw = _LOWER[np.frombuffer(text + b"\n", dtype=np.uint8)]
        word = ~_SPACE[raw]
        piece = np.cumsum(_BREAKS[raw], dtype=np.int32)
        after = np.r_[False, word[:-1]]
        self.piece = piece[np.flatnonzero(after & ~word) - 1]
        self.raw = np.where(word, raw, np.uint8(32))[word | after]
        self.ends = np.flatnonzero(self.raw == 32)
        self.starts = np.r_[0, self.ends[:-1] + 1] if len(self.ends) else self.ends
        lengths = self.ends - self.starts
        self.words = mixed(rolling.of(self.raw).parts(self.starts, self.ends) + lengths.astype(np.uint64)) if len(lengths) else np.zeros(0, np.uint64)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of the first word and fingerprint of every n-gram that lies within one piece."""
        count = max(0, len(self.words) - n + 1)
        hashes = np.full(count, n, dtype=np.uint64)
        for k in range(n):
            hashes = hashes * np.uint64(BASE) + self.words[k : k + count]
        whole = np.flatnonzero(self.piece[:count] == self.piece[n - 1 : n - 1 + count])
        return whole, mixed(hashes[whole])

    def phrases(self, firsts: np.ndarray, hashes: np.ndarray, n: int) -> tuple[list[bytes], list[int]]:
        """The distinct phrases of n words that start at `firsts`, and how often each occurs, checked against the text."""
        texts, counts = [], []
        while len(firsts):
            _, at, group, each = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            model = firsts[at][group]
            same = self._equal(firsts, model, n)
            if not same.all():
                each = np.bincount(group[same], minlength=len(at))
            starts, ends = self.starts[firsts[at]].tolist(), self.ends[firsts[at] + n - 1].tolist()
            held = self.raw.tobytes()
            texts += [held[a:b] for a, b in zip(starts, ends, strict=True)]
            counts += each.tolist()
            # Other phrases with the fingerprint of one that was taken come next.
            firsts, hashes = firsts[~same], hashes[~same]
        return texts, counts

    def _equal(self, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
        """Whether the n words from each of `a` on read the same as those from `b` on."""
        lengths = self.ends[a + n - 1] - self.starts[a]
        same = lengths == self.ends[b + n - 1] - self.starts[b]
        check = np.flatnonzero(same & (a != b))
        if len(check):
            size = lengths[check]
            differs = self.raw[_ranges(self.starts[a[check]], size)] != self.raw[_ranges(self.starts[b[check]], size)]
            same[check] = np.add.reduceat(differs, np.cumsum(size) - size, dtype=np.int64) == 0
        return same


def _segments(texts: list[bytes]) -> Iterator[bytes]:
    """The texts one after the other, in stretches of limited size; a longer text is cut where a piece ends."""
    held, size = [], 0
    for text in texts:
        at = 0
        while len(text) - at > SEGMENT_BYTES:
            limit = at + SEGMENT_BYTES
            cut = max(text.rfind(b, at, limit) for b in (b"\n", b".", b",")) + 1
            if not cut:
                cut = min((c for c in (text.find(b, limit) for b in (b"\n", b".", b",")) if c >= 0), default=len(text) - 1) + 1
            yield text[at:cut]
            at = cut
        held.append(text[at:])
        size += len(held[-1])
        if size >= SEGMENT_BYTES:
            yield b"\n".join(held)
            held, size = [], 0
    if held:
        yield b"\n".join(held)


def _by_lang(batch: pd.DataFrame, rolling: RollingHash) -> Iterator[tuple[str, np.uint64, Segment]]:
    """The segments of each language, with a number that sets its fingerprints apart."""
    for lang, rows in batch.groupby("lang", sort=True):
        name = np.frombuffer(b"-" + lang.encode("utf-8", "replace"), dtype=np.uint8)
        own = mixed(rolling.of(name).parts(np.array([0]), np.array([len(name)])))[0]
        for text in _segments([t.encode("utf-8", "replace") for t in rows["t"]]):
            yield lang, own, Segment(text, rolling)


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """How often each frequent phrase occurs in each language: (lang, words, phrase, count), `least` times or more.

    The row with 0 words and the empty phrase counts all words of the language.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG)).alias("lang"), body().alias("t"), F.xxhash64("doc_id", "text").alias("h"))
    total = rows.agg(F.coalesce(F.sum(F.octet_length("t")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // BLOCK_BYTES))
    # A power of two, so that the first bits of a fingerprint name its bucket.
    bits = max(1, -(-total * longest // (6 * BUCKET_BYTES // 5)) - 1).bit_length()
    keep = np.uint64(64 - VALUE_BITS - bits)
    dealt = rows.select(F.pmod("h", F.lit(blocks)).alias("block"), "lang", "t")

    def fingerprints(batch: pd.DataFrame) -> pd.DataFrame:
        rolling, found = RollingHash(), []
        block = int(batch["block"].iloc[0])
        for _, own, segment in _by_lang(batch, rolling):
            found += [mixed(segment.ngrams(n)[1] ^ own) >> keep for n in range(1, longest + 1)]
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        limits = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(VALUE_BITS)).tolist()
        values, counts = keys.astype(np.uint32), np.minimum(counts, least).astype(np.uint32)
        found = [(b, block, values[x:y].tobytes(), counts[x:y].tobytes()) for b, (x, y) in enumerate(zip(limits, limits[1:], strict=False)) if x < y]
        return pd.DataFrame(found, columns=["bucket", "block", "fingerprints", "counts"])

    def frequent(bucket: pd.DataFrame) -> pd.DataFrame:
        own = int(bucket["bucket"].iloc[0])
        values = [np.frombuffer(v, dtype=np.uint32) for v in bucket["fingerprints"]]
        every = np.concatenate(values)
        order = np.argsort(every, kind="stable")
        ranked = every[order]
        first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        sums = np.add.reduceat(np.frombuffer(b"".join(bucket["counts"]), dtype=np.uint32)[order], first, dtype=np.int64)
        often = ranked[first[sums >= least]]
        back = [(b, own, v[np.isin(v, often)].tobytes()) for b, v in zip(bucket["block"], values, strict=True)]
        return pd.DataFrame([x for x in back if x[2]], columns=["block", "bucket", "fingerprints"])

    def phrases(batch: pd.DataFrame, often: pd.DataFrame) -> pd.DataFrame:
        rolling, found = RollingHash(), defaultdict(Counter)
        keys = [np.frombuffer(v, dtype=np.uint32).astype(np.uint64) | np.uint64(b << VALUE_BITS) for b, v in zip(often["bucket"], often["fingerprints"], strict=True)]
        # The last key is larger than any fingerprint, so that each has a key to be compared with.
        keys = np.sort(np.concatenate([*keys, np.array([np.iinfo(np.uint64).max])]))
        for lang, own, segment in _by_lang(batch, rolling) if len(batch) else ():
            found[lang, 0][b""] += len(segment.words)
            for n in range(1, longest + 1):
                firsts, hashes = segment.ngrams(n)
                own_keys = mixed(hashes ^ own) >> keep
                is_often = keys[np.searchsorted(keys, own_keys)] == own_keys
                counts = found[lang, n]
                for phrase, count in zip(*segment.phrases(firsts[is_often], hashes[is_often], n), strict=True):
                    counts[phrase] += count
        parts = [pd.DataFrame({"lang": lang, "words": n, "phrase": list(c), "count": list(c.values())}) for (lang, n), c in found.items() if c]
        return pd.concat(parts) if parts else pd.DataFrame(columns=["lang", "words", "phrase", "count"])

    sent = dealt.groupBy("block").applyInPandas(fingerprints, "bucket long, block long, fingerprints binary, counts binary")
    back = sent.groupBy("bucket").applyInPandas(frequent, "block long, bucket long, fingerprints binary")
    written = dealt.groupBy("block").cogroup(back.groupBy("block")).applyInPandas(phrases, "lang string, words int, phrase binary, count long")
    counted = written.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
    return counted.where((F.col("count") >= least) | (F.col("words") == 0)).withColumn("phrase", F.col("phrase").cast("string"))


def _part(first: Column | int, length: Column | int) -> Column:
    """The phrase made of so many of the words in column `w`, from a place on."""
    return F.array_join(F.slice("w", first, length), " ")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, inside: int = INSIDE, reported: int = REPORTED) -> DataFrame:
    """The best-scoring phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are split into pieces at punctuation and line breaks, and pieces into words at spaces and tabs; A-Z count as
    a-z. A phrase has two words or more and occurs `a` times, at least `least`. Cut in two, its parts occur `l` and `r`
    times; its score is 2,000,000 * a / (l + r), rounded down, at the cut where that is lowest, ties going to the
    earliest. `n` is the number of words in the language. Left out are phrases of which at least `inside` hundredths of the occurrences
    lie in one longer phrase. Ranks go by score, then a, then the phrase, and end at `reported`.

    NULL and empty texts have no phrases; a NULL lang counts as `und`. Repeated rows count as often as they occur.
    """
    shared_dir(docs.sparkSession)
    counted = phrase_counts(docs, longest, least).checkpoint()
    known = counted.where("words > 0").select("lang", "phrase", F.col("count").alias("f"))
    phrases = counted.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("w"))

    cuts = phrases.select("lang", "phrase", "a", "words", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    # Exact beyond 64 bits: the product is a decimal.
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("s"))

    # Shorter phrases of two words or more inside each phrase, and the most frequent phrase around each of them.
    spans = F.explode(F.filter(
        F.flatten(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda i: F.transform(
            F.sequence(F.lit(2), F.greatest(F.col("words") - 1, F.lit(2))), lambda size: F.struct(i.alias("i"), size.alias("size"))
        ))), lambda s: s["i"] + s["size"] - 1 <= F.col("words")
    )).alias("s")
    around = phrases.where("words > 2").select("lang", "a", "w", spans).select("lang", "a", _part(F.col("s.i"), F.col("s.size")).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {inside} * a"))

    order = Window.partitionBy("lang").orderBy(F.desc("s.score"), F.desc("a"), "phrase")
    top = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    words = counted.where("words = 0").select("lang", F.col("count").alias("n"))
    return top.join(words, "lang").select("lang", "rank", "phrase", "a", "s.l", "s.r", "n", F.col("s.score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of each language."""
    return collocations(read_input(spark, root, "documents", ["doc_id", "text", "lang"]))
