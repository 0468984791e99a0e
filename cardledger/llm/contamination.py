"""Benchmark passages in documents, found by the q-gram lemma and verified by banded alignment.

A passage of m characters that occurs with at most e edits shares at least m + 1 - q * (e + 1) q-grams with its place
in the document, and all of them lie on at most 2e + 1 neighbouring diagonals (document position less passage
position). Diagonals are grouped into overlapping bands, shared q-grams are counted per band, and only bands that
reach the bound are aligned, within the edit budget.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.tables import body, packed, unpacked
from cardledger.sources.feed import read_input

Q = 10
EDIT_RATE = 0.08
# Powers of the hash base.
B = {k: np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in (1, 2, 4)}
# Passages travel to the executors in blocks of at most so many; every block sees all documents.
PASSAGES_PER_BLOCK = 20_000
CHARS_AT_ONCE = 1 << 16
FILTER_BITS = 20
FOUND = "array<struct<item_id:long,start:int,end:int,edits:int>>"


def code_points(text: str) -> np.ndarray:
    """The text's characters as numbers, with A-Z in lower case and white space as blanks."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).copy()
    chars[(chars >= 65) & (chars <= 90)] += 32
    chars[(chars >= 9) & (chars <= 13)] = 32
    return chars


def qgram_hashes(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at each position; the last q - 1 positions have none."""
    n = len(chars) - Q + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    # Hashes of 2, 4 and 8 characters, each joined from two of half the length; the last two characters follow.
    one = chars.astype(np.uint64)
    two = one[:-1] * B[1] + one[1:]
    four = two[:-2] * B[2] + two[2:]
    eight = four[:-4] * B[4] + four[4:]
    return (eight[:n] * B[2] + two[8 : 8 + n]) * B[1]


def edit_distance_within(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn the passage into a part of the region, with the part's start and end; None above the budget.

    One row of the alignment per passage character. The region is at most a few budgets longer than the passage, so
    a row is the band.
    """
    width = len(region) + 1
    steps = np.arange(width)
    cost, start = np.zeros(width, dtype=np.int64), steps.copy()
    for i, c in enumerate(passage, 1):
        down = cost + 1
        across = np.r_[i + 1, cost[:-1] + (region != c)]
        best = np.where(across <= down, across, down)
        origin = np.where(across <= down, np.r_[0, start[:-1]], start)
        # Characters that only the region has: each costs 1, carried from the best column to the left.
        key = (best - steps) * width + (width - 1 - steps)
        low = np.minimum.accumulate(key)
        column = width - 1 - low % width
        cost, start = best[column] + steps - column, origin[column]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return (int(cost[end]), int(start[end]), end) if cost[end] <= budget else None


def _position(passage: np.ndarray, region: np.ndarray) -> int | None:
    """Where the region holds the passage without edits."""
    for at in np.flatnonzero(region[: len(region) - len(passage) + 1] == passage[0]) if len(region) >= len(passage) else ():
        if np.array_equal(region[at : at + len(passage)], passage):
            return int(at)
    return None


class PassageIndex:
    """The q-grams of a block of passages."""

    def __init__(self, passages: list[tuple[int, str]], edit_rate: float):
        self.items = [(i, p) for i, text in passages if len(p := code_points(text.strip())) >= Q]
        grams = [qgram_hashes(p) for _, p in self.items]
        self.budget = np.array([self._edits(len(p), edit_rate) for _, p in self.items], dtype=np.int64)
        self.bound = np.array([len(p) + 1 - Q * (e + 1) for (_, p), e in zip(self.items, self.budget, strict=True)], dtype=np.int64)
        every = np.concatenate([np.zeros(0, dtype=np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([np.zeros(0, dtype=np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.known = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.known[every >> np.uint64(64 - FILTER_BITS)] = True

    @staticmethod
    def _edits(length: int, rate: float) -> int:
        """The allowed edits, lowered for short passages until the lemma asks for at least one q-gram."""
        return min(int(length * rate), length // Q - 1)

    def find(self, chars: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Each passage's best place in one document: (item, start, end, edits)."""
        hits = []
        for at in range(0, max(len(chars) - Q + 1, 0), CHARS_AT_ONCE):
            grams = qgram_hashes(chars[at : at + CHARS_AT_ONCE + Q - 1])
            place = np.flatnonzero(self.known[grams >> np.uint64(64 - FILTER_BITS)])
            low, high = (np.searchsorted(self.grams, grams[place], side) for side in ("left", "right"))
            place, low, n = place[high > low] + at, low[high > low], (high - low)[high > low]
            entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)
            hits.append((np.repeat(place, n), entry))
        if not sum(len(p) for p, _ in hits):
            return []
        place, entry = (np.concatenate(x) for x in zip(*hits, strict=True))
        # A passage that would start before the text isn't whole.
        whole = place - self.offset[entry] >= -self.budget[self.item[entry]]
        place, entry = place[whole], entry[whole]
        if not len(place):
            return []
        item = self.item[entry]
        # Bands are twice as wide as the budget needs and start every half width, so some band holds all diagonals.
        half = 2 * self.budget[item] + 1
        diagonal = place - self.offset[entry] + half * 2
        band = np.concatenate([diagonal // half, diagonal // half - 1])
        # Each passage position counts once in a band, however often the document repeats its q-gram there.
        n_bands, longest = int(band.max()) + 2, int(self.offset.max()) + 1
        place = (np.r_[item, item] * n_bands + band + 1) * longest + np.r_[self.offset[entry], self.offset[entry]]
        bands, counts = np.unique(np.unique(place) // longest, return_counts=True)
        enough = np.flatnonzero(counts >= self.bound[bands // n_bands])
        bands = bands[enough[np.argsort(-counts[enough], kind="stable")]]
        best: dict[int, tuple[int, int, int]] = {}
        for i, b in zip((bands // n_bands).tolist(), (bands % n_bands - 1).tolist(), strict=True):
            if i in best and best[i][0] == 0:
                continue
            passage = self.items[i][1]
            budget = int(self.budget[i])
            width = 2 * budget + 1
            start = max((b - 2) * width - budget, 0)
            region = chars[start : b * width + len(passage) + budget]
            same = _position(passage, region)
            match = edit_distance_within(passage, region, budget) if same is None else (0, same, same + len(passage))
            if match:
                edits, s, e = match
                best[i] = min(best.get(i, (budget + 1, 0, 0)), (edits, start + s, start + e))
        return [(self.items[i][0], s, e, edits) for i, (edits, s, e) in sorted(best.items())]


def _finder(passages: Broadcast, edit_rate: float) -> Callable[[str], Column]:
    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(passages.value, edit_rate)
        for texts in batches:
            found = [index.find(code_points(t)) for t in texts]
            yield pd.Series([[dict(zip(("item_id", "start", "end", "edits"), f, strict=True)) for f in x] for x in found])

    return find


def _found(docs: DataFrame, passages: DataFrame, edit_rate: float) -> DataFrame:
    """The packed rows with `found`, the passages in them."""
    spark = docs.sparkSession
    usable = passages.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    n_blocks = max(1, -(-usable.count() // PASSAGES_PER_BLOCK))
    out = docs.select(packed(docs).alias("row"), body().alias("t"), F.array().cast(FOUND).alias("found"))
    for block in range(n_blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(sorted({(r.item_id, r.text) for r in rows}))

        out = out.withColumn("found", F.concat("found", _finder(shared, edit_rate)("t")))
    return out.select("row", "found")


def find_passages(docs: DataFrame, passages: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Adds `found`, the passages (item_id, text) that `text` holds: array of (item_id, start, end, edits).

    A passage counts if it occurs whole with at most `edit_rate` times its length in edits; case and kinds of white
    space don't matter. Each is listed once, at its best place, in code points, end exclusive. Passages shorter than
    ten characters are no evidence and are left out, as are NULL ones. NULL and empty texts hold none. An existing
    column `found` is replaced.
    """
    return unpacked(_found(docs, passages, edit_rate), "row", docs.columns, found=F.col("found"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold benchmark passages, with the passages' ids and the fewest edits."""
    docs = read_input(spark, root, "documents", ["doc_id", "text"])
    found = find_passages(docs, read_input(spark, root, "benchmark")).where(F.size("found") > 0)
    ids = F.transform("found", lambda f: f["item_id"])
    return found.select("doc_id", ids.alias("item_ids"), F.array_min(F.transform("found", lambda f: f["edits"])).alias("edits"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any benchmark passage, with their columns."""
    found = _found(docs, read_input(spark, root, "benchmark"), EDIT_RATE)
    return unpacked(found.where(F.size("found") == 0), "row", docs.columns)
