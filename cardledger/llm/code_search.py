"""Exact nearest neighbours of binary codes, by incremental multi-index hashing.

A code of 64 bits is cut into four segments of 16, and every segment has an index from its value to the codes that
hold it. For a query, all values within radius 0 of each of its segments are looked up, then radius 1, and so on. A
code not found up to radius r differs in more than r bits in every segment, so its distance is at least 4 * (r + 1).
As soon as the k-th verified distance lies below that bound, nothing closer or equally close can be missing.

Codes are split into shards and queries into blocks. Each pair of a shard and a block is one task of bounded size,
which returns the shard's k nearest codes for each query; the k best of all shards are the result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.sources.feed import read_input

BITS, SEGMENTS, SEGMENT_BITS = 64, 4, 16
SHARD_ROWS = 100_000
QUERY_BLOCK_ROWS = 20_000
# Few queries are cut finer, to keep this many tasks busy.
LEAST_BLOCKS, LEAST_BLOCK_ROWS = 16, 200
# So many queries grow their radius together, and so many candidates are verified at a time: this bounds memory.
QUERIES_AT_ONCE = 200
CANDIDATES_AT_ONCE = 2_000_000
NEAREST = 10


def sign_code(vector: Column) -> Column:
    """A 64-bit code from the signs of a vector: bit i is set where component i is positive.

    Missing components count as not positive; a NULL vector has no code. A vector of over 64 components is an error.
    """
    bits = [
        F.when(F.coalesce(F.get(vector, F.lit(i)), F.lit(0.0)) > 0, F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long"))
        for i in range(BITS)
    ]
    code = bits[0]
    for b in bits[1:]:
        code = code.bitwiseOR(b)
    too_wide = F.raise_error(F.lit(f"a sign code holds vectors of up to {BITS} components"))
    return F.when(F.size(vector) > BITS, too_wide).when(vector.isNotNull(), code)


def _segments(codes: np.ndarray) -> np.ndarray:
    """The segments of each code as one row of four 16-bit numbers."""
    return np.ascontiguousarray(codes, dtype=np.int64).view(np.uint16).reshape(-1, SEGMENTS)


def _masks(radius: int) -> np.ndarray:
    """All 16-bit numbers with `radius` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], dtype=np.uint16)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers starts[0], starts[0] + 1, ... (counts[0] of them), then those of starts[1], and so on."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - np.repeat(before - starts, counts)


class SegmentIndex:
    """The shard's codes, sorted by the value of each segment in turn."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.parts = ids, _segments(codes)
        self.order = [np.argsort(self.parts[:, s], kind="stable") for s in range(SEGMENTS)]
        self.first = [np.r_[0, np.cumsum(np.bincount(self.parts[:, s], minlength=1 << SEGMENT_BITS))] for s in range(SEGMENTS)]

    def at_radius(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, code number and distance of all codes whose nearest segment differs in `radius` bits."""
        masks, found = _masks(radius), []
        for s in range(SEGMENTS):
            values = queries[:, s, None] ^ masks[None, :]
            starts, counts = self.first[s][values], self.first[s][values.astype(np.int64) + 1] - self.first[s][values]
            row_counts = counts.sum(axis=1)
            piece = np.cumsum(row_counts) // CANDIDATES_AT_ONCE
            for p in np.unique(piece):
                rows = np.flatnonzero(piece == p)
                q = np.repeat(rows, row_counts[rows])
                c = self.order[s][_ranges(starts[rows].ravel(), counts[rows].ravel())]
                apart = np.bitwise_count(queries[q] ^ self.parts[c])
                # A code can come up in several segments; it counts for the first of its nearest ones.
                own = apart.argmin(axis=1) == s
                found.append((q[own], c[own], apart[own].sum(axis=1, dtype=np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and distance of each query's k nearest codes; ties go to the smaller id."""
        parts, open_ = _segments(queries), np.arange(len(queries))
        best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        for radius in range(SEGMENT_BITS + 1):
            q, c, d = self.at_radius(parts[open_], radius)
            q, i, d = (np.concatenate(x) for x in zip(best, (open_[q], self.ids[c], d), strict=True))
            order = np.lexsort((i, d, q))
            q, i, d = q[order], i[order], d[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            keep = rank < k
            best = q[keep], i[keep], d[keep]
            # Complete: the k-th distance is below what any code not yet seen can have.
            sure = q[(rank == k - 1) & (d < SEGMENTS * (radius + 1))]
            open_ = np.setdiff1d(open_, sure, assume_unique=True)
            if not len(open_):
                break
        return best


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The k codes nearest to each query: (query_id, id, distance, rank), the query's own id left out.

    Both tables have (id, code), ids unique, code a 64-bit number. Rows without id or code are not part of the search.
    Ties at the k-th distance go to the smaller id. A query has fewer than k rows only if there are fewer codes.
    """
    codes, queries = (t.where("id IS NOT NULL AND code IS NOT NULL").select("id", "code") for t in (codes, queries))
    n_queries = queries.count()
    n_shards = max(1, -(-codes.count() // SHARD_ROWS))
    n_blocks = max(1, -(-n_queries // QUERY_BLOCK_ROWS), min(LEAST_BLOCKS, -(-n_queries // LEAST_BLOCK_ROWS)))

    def dealt(t: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return t.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(other, every)

    left = dealt(queries, "block", n_blocks, "shard", n_shards).groupBy("block", "shard")
    right = dealt(codes, "shard", n_shards, "block", n_blocks).groupBy("block", "shard")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "id": [], "distance": []}).astype("int64")
        index = SegmentIndex(held["id"].to_numpy(), held["code"].to_numpy())
        ids, values, found = asked["id"].to_numpy(), asked["code"].to_numpy(), []
        for at in range(0, len(ids), QUERIES_AT_ONCE):
            q, i, d = index.nearest(values[at : at + QUERIES_AT_ONCE], k + 1)
            found.append(pd.DataFrame({"query_id": ids[at + q], "id": i, "distance": d}))
        return pd.concat(found)

    found = left.cogroup(right).applyInPandas(search, "query_id long, id long, distance long").where("id <> query_id")
    pairs = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "id"))), 1, k).alias("near"))
    rows = pairs.select("query_id", F.posexplode("near").alias("rank", "near"))
    return rows.select("query_id", F.col("near.id").alias("id"), F.col("near.distance").cast("int").alias("distance"), (F.col("rank") + 1).alias("rank"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings, by sign code, of every embedding whose id is divisible by 20."""
    codes = read_input(spark, root, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where("id % 20 = 0"))
