"""Hard negatives for contrastive training: rows of another label that score a set share of what a positive scores.

For two anchors a and b and a candidate c, the scores differ by at most |a - b| * |c|. The anchors of a task therefore
form a spanning tree of least total length. Only its root is scored against every candidate; each other anchor takes over its
parent's scores as bounds, wider by edge length times candidate norm, and scores again only the candidates whose
bounds overlap a window it looks for. Where vectors are spread out evenly the bounds are wide and most are scored again.

Anchors are dealt into blocks and rows into shards. A pair of both is one task of bounded size, which returns the best
rows of its shard for each window; the best of all shards are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.sources.workspace import shared_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative scores from 30 to 90 hundredths of the positive.
SHARE = (30, 90)
SHARD_ROWS, BLOCK_ANCHORS = 100_000, 2_000
# Few anchors are cut finer, to keep this many tasks busy.
LEAST_BLOCKS, LEAST_BLOCK_ANCHORS = 8, 10
CANDIDATES_AT_ONCE = 2_048
# Scores stay exact as 64-bit floats up to here, and as integers up to the second limit.
EXACT_FLOAT, EXACT_INTEGER = 2.0**53, 2.0**62


def _scaled(vectors: pd.Series) -> pd.Series:
    """Components as whole 256ths, 32 bits each; NULL if one is missing, not finite, or too large for exact scores."""

    def one(v) -> bytes | None:
        if v is None:
            return None
        whole = np.floor(SCALE * np.asarray(v, dtype=np.float64))
        return whole.astype("<i4").tobytes() if (whole**2).sum() < EXACT_INTEGER else None

    with np.errstate(over="ignore", invalid="ignore"):
        return vectors.map(one, na_action=None)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """One row for each vector; shorter ones are filled up with zeros, which changes no score."""
    width = max(vectors.map(len).max(), 4)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in vectors), dtype="<i4").reshape(len(vectors), -1).astype(np.int64)


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """The least spanning tree as (point, parent, distance), parents first; the first point is the root, its own parent."""
    points = points.astype(np.float64)
    norms = (points**2).sum(axis=1)
    near, parent, out = np.full(len(points), np.inf), np.zeros(len(points), dtype=np.int64), []
    left = np.ones(len(points), dtype=bool)
    near[0] = 0
    for _ in points:
        at = int(np.flatnonzero(left)[near[left].argmin()])
        left[at] = False
        # Rounding must not make a distance too small, as bounds are built on it.
        out.append((at, int(parent[at]), float(np.sqrt(((points[at] - points[parent[at]]) ** 2).sum()) * (1 + 1e-9))))
        apart = norms + norms[at] - 2 * (points @ points[at])
        closer = left & (apart < near)
        near[closer], parent[closer] = apart[closer], at
    return out


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    at = np.arange(len(ids))
    if len(ids) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


class AnchorTree:
    """Finds the best candidates for each window of each anchor, going down a spanning tree of the anchors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: list[np.ndarray], k: int, same_label: bool):
        self.ids, self.labels, self.vectors, self.windows = ids, labels, vectors, windows
        self.k, self.same_label = k, same_label
        self.tree = spanning_tree(vectors)
        self.longest = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max())
        nothing = np.zeros(0, dtype=np.int64)
        self.best = [[(nothing, nothing)] * len(w) for w in windows]
        self.scored = 0

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Takes some more candidates."""
        norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-9)
        exact = self.longest * norms.max() < EXACT_FLOAT
        anchors, rows = (x.astype(np.float64) if exact else x for x in (self.vectors, vectors))
        low, high = np.empty((2, len(anchors), len(rows)))
        for a, parent, edge in self.tree:
            if a == parent:
                found = np.arange(len(rows))
            else:
                # One more on each side covers rounding.
                low[a], high[a] = low[parent] - (edge * norms + 1), high[parent] + (edge * norms + 1)
                wanted = np.zeros(len(rows), dtype=bool)
                for (least, most), (_, scores) in zip(self.windows[a], self.best[a], strict=True):
                    if len(scores) == self.k:
                        least = scores[-1]
                    wanted |= (high[a] >= least) & (low[a] <= most)
                found = np.flatnonzero(wanted & self._partners(a, ids, labels))
            scores = (rows if len(found) == len(rows) else rows[found]) @ anchors[a]
            low[a, found] = high[a, found] = scores
            self.scored += len(found)
            if a == parent:
                own = self._partners(a, ids, labels)
                found, scores = found[own], scores[own]
            self._keep(a, ids[found], scores.astype(np.int64))

    def _partners(self, a: int, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (labels == self.labels[a]) & (ids != self.ids[a]) if self.same_label else labels != self.labels[a]

    def _keep(self, a: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for w, (least, most) in enumerate(self.windows[a]):
            inside = (scores >= least) & (scores <= most)
            both = [np.concatenate(x) for x in zip(self.best[a][w], (ids[inside], scores[inside]), strict=True)]
            first = _first(*both, self.k)
            self.best[a][w] = both[0][first], both[1][first]

    def results(self) -> Iterator[tuple[int, int, int, int]]:
        """Anchor, number of the window, candidate and score."""
        for a, windows in enumerate(self.best):
            for w, (ids, scores) in enumerate(windows):
                for i, s in zip(ids.tolist(), scores.tolist(), strict=True):
                    yield int(self.ids[a]), w, i, s


def best_in_windows(rows: DataFrame, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For every window of every anchor, the k best rows with a score inside: (anchor_id, window, id, score, rank).

    `rows` has (id, label, v); `asked` has the same and `least` and `most`, two lists with the limits of the windows.
    Partners are the other rows of the anchor's label, or all rows of other labels.
    """
    n_asked, n_shards = asked.count(), max(1, -(-rows.count() // SHARD_ROWS))
    n_blocks = max(1, -(-n_asked // BLOCK_ANCHORS), min(LEAST_BLOCKS, -(-n_asked // LEAST_BLOCK_ANCHORS)))

    def dealt(t: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        # The anchors are rows too; new names keep Spark from confusing the columns of both sides.
        t = t.select(*[F.col(c).alias(c) for c in t.columns])
        return t.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(other, every)

    def search(anchors: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(held):
            windows = [np.stack([a, b], axis=1) for a, b in zip(anchors["least"], anchors["most"], strict=True)]
            tree = AnchorTree(anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["v"]), windows, k, same_label)
            for at in range(0, len(held), CANDIDATES_AT_ONCE):
                some = held.iloc[at : at + CANDIDATES_AT_ONCE]
                tree.add(some["id"].to_numpy(), some["label"].to_numpy(), _matrix(some["v"]))
            found = list(tree.results())
        return pd.DataFrame(found, columns=["anchor_id", "window", "id", "score"], dtype="int64")

    left = dealt(asked, "block", n_blocks, "shard", n_shards).groupBy("block", "shard")
    right = dealt(rows, "shard", n_shards, "block", n_blocks).groupBy("block", "shard")
    found = left.cogroup(right).applyInPandas(search, "anchor_id long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, share: tuple[int, int] = SHARE
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring negatives within a share of the positive's score.

    `vectors` has (vec_id, embedding, label); `is_anchor` is a condition on vec_id. Scores are inner products of the
    components in whole 256ths. An anchor's positives are the highest-scoring other rows of its label. Negatives have
    another label and at least share[0] and at most share[1] hundredths of the positive's score. Ties go to the smaller
    vec_id. `rank` counts the returned negatives of a positive from 1.

    Rows take no part if their id, label, vector or a component is NULL or not finite, or if the vector is so long that
    scores would pass 64 bits. Of rows with one id, one counts: the one with the smallest label, then vector. Vectors of
    unequal length are compared as if filled up with zeros. Anchors without positives or negatives have no rows.
    """
    shared_dir(vectors.sparkSession)
    known = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.pandas_udf(_scaled, "binary")("embedding").alias("v"))
    known = known.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
    rows = known.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.*").checkpoint()
    anchors = rows.withColumn("vec_id", F.col("id")).where(is_anchor).drop("vec_id")

    def limit(x: int) -> Column:
        return F.array(F.lit(x).cast("long"))

    any_score = anchors.withColumns({"least": limit(-(1 << 62)), "most": limit(1 << 62)})
    near = best_in_windows(rows, any_score, positives, same_label=True).checkpoint()

    # The windows of an anchor, at most one for each positive, in the order of the positives.
    scores = F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"].cast("decimal(20,0)"))
    asked = near.groupBy(F.col("anchor_id").alias("id")).agg(scores.alias("p")).join(anchors, "id").select(
        "id", "label", "v",
        F.transform("p", lambda p: F.ceil(p * share[0] / 100).cast("long")).alias("least"),
        F.transform("p", lambda p: F.floor(p * share[1] / 100).cast("long")).alias("most"),
    )
    far = best_in_windows(rows, asked, negatives, same_label=False)
    far = far.select("anchor_id", (F.col("window") + 1).alias("of"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor_id", F.col("rank").alias("of"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(far, ["anchor_id", "of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
