"""Near-duplicate documents: an exact-threshold Jaccard join of word n-gram sets over prefix trees.

Every document is the set of its distinct 5-word shingles, as 64-bit hashes. The join has three steps:

1. Documents meet at the nodes of `TREES` prefix trees. Each tree has an order of all hashes, the same for all
   documents, and a set is filed under its first `DEPTH` hashes in that order. Large sets have room for several trees in
   one order, each of which starts at another place of it and goes round.
2. The sets that met are put into a prefix tree, whose nodes are pieces of sets. A set walks down the tree, overlaps
   with a shared piece are counted once, and a subtree is left as soon as the hashes that remain on both sides cannot
   lift the overlap to what the threshold asks for. A walk that reaches a leaf knows the exact overlap.
3. Links become connected components. Each set is first compared with one hub near the middle of its group, which joins
   most copies. Where several components remain, the members outside the largest one are walked against all.

Two sets meet in a tree if the first hashes of their union are all shared. At a similarity of 0.75 that has a chance of
0.316, and of 0.282 in the worst case, a union of 20 hashes. So the chance to meet in none of 48 trees is between 1e-8
and 1.3e-7, and far less above the threshold. Texts that only have a passage in common rarely meet: one that makes up
a fifth of both brings them together in 1 tree of 600.
Sets of up to `FEW` hashes are filed under each two neighbouring hashes instead, which misses no similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.components import connected_components, tops
from cardledger.llm.hashing import BASE, RollingHash, mixed
from cardledger.llm.tables import body, packed, unpacked
from cardledger.sources.feed import read_input
from cardledger.sources.workspace import shared_dir

WORDS = 5
THRESHOLD = (3, 4)
TREES, DEPTH = 48, 4
# Sets of up to FEW hashes are filed by neighbours, those of over 3/4 as many in the trees: similar sets share a way.
FEW = 16
# Sets of under so many hashes are filed in so many orders, from so many evenly spaced starts in each: 48 trees for all.
FILINGS = [(64, 48, 1), (256, 12, 4), (1024, 3, 16), (float("inf"), 1, 48)]
BLOCK_SETS = 500
HUB = -1
PIECES = 16
# The ids of sets to fetch are sent to all executors up to this many; beyond it the texts are shuffled to them.
BROADCAST_IDS = 2_000_000

_ORDERS = np.random.default_rng(9).integers(0, 1 << 63, TREES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Shingler:
    """Hashes of a text's distinct shingles."""

    def __init__(self) -> None:
        self.rolling = RollingHash()

    def shingles(self, text: str) -> np.ndarray:
        """Ascending hashes of the distinct 5-word shingles; of the whole sequence if there are fewer words."""
        raw = np.frombuffer(b" " + text.encode("utf-8", "replace").lower() + b" ", dtype=np.uint8)
        space = _SPACE[raw]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        words = mixed(self.rolling.of(raw).parts(starts, ends) + (ends - starts).astype(np.uint64))
        size = min(WORDS, len(words))
        n = len(words) - size + 1
        out = np.full(n, size, dtype=np.uint64)
        for k in range(size):
            out = out * np.uint64(BASE) + words[k : k + n]
        out = np.sort(mixed(out))
        return out[np.concatenate([[True], out[1:] != out[:-1]])]


def _filings(n: int) -> list[tuple[int, int]]:
    """How a set of n hashes is filed: numbers of orders and of starts in each. A set near a limit is filed both ways."""
    ways = [next(w for w in FILINGS if size < w[0]) for size in (n, -(-n * 4 // 3))]
    return [w[1:] for w in dict.fromkeys(ways)]


def tree_paths(s: np.ndarray) -> np.ndarray:
    """The places under which a set of ascending hashes is filed, as hashes."""
    found = [np.zeros(0, dtype=np.uint64)]
    if 1 < len(s) <= FEW:
        found.append(mixed(s[:-1] * np.uint64(BASE) + s[1:]))
    if len(s) * 4 > FEW * 3:
        for orders, starts in _filings(len(s)):
            ways = np.sort(s * _ORDERS[:orders, None], axis=1)
            limits = np.arange(starts, dtype=np.uint64) * np.uint64((1 << 64) // starts - 1)
            first = np.array([np.searchsorted(w, limits) for w in ways])[:, :, None] + np.arange(DEPTH)
            first = mixed(ways[np.arange(orders)[:, None, None], first % len(s)]).sum(axis=2, dtype=np.uint64)
            found.append(mixed(first + _ORDERS[:orders, None] + limits).ravel())
    return np.concatenate(found)


def _signature(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Size of the set, a digest of it, and the places where it meets others."""
    shingler = Shingler()
    for texts in batches:
        rows = []
        for text in texts:
            s = shingler.shingles(text)
            digest = mixed(np.bitwise_xor.reduce(mixed(s + np.uint64(1)), keepdims=True) + np.uint64(len(s))) if len(s) else None
            rows.append((len(s), None if digest is None else int(digest.view(np.int64)[0]), tree_paths(s).view(np.int64)))
        out = pd.DataFrame(rows, columns=["n", "node", "paths"])
        yield out.assign(node=out["node"].astype("Int64"))


def _set_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    shingler = Shingler()
    for texts in batches:
        yield pd.Series([shingler.shingles(t).tobytes() for t in texts])


class PrefixTree:
    """Sets as paths of pieces: piece p of a set are its hashes in the p-th of equal ranges."""

    def __init__(self, sets: list[np.ndarray]):
        n = len(sets)
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        every = np.concatenate(sets)
        self.hashes, ranked = np.unique(every, return_inverse=True)
        first = np.r_[0, np.cumsum(self.sizes)]
        self.sets = [ranked[first[i] : first[i + 1]] for i in range(n)]
        limits = (np.arange(1, PIECES, dtype=np.uint64) * np.uint64((1 << 64) // PIECES)).astype(np.uint64)
        cuts = np.array([np.r_[0, np.searchsorted(s, limits), len(s)] for s in sets])
        rest = self.sizes[:, None] - cuts[:, 1:]
        self.rest = rest
        self.levels = []
        node = np.zeros(n, dtype=np.int64)
        for p in range(PIECES):
            seen: dict[tuple[int, bytes], int] = {}
            pieces, parents, now = [], [], np.zeros(n, dtype=np.int64)
            for i in range(n):
                piece = self.sets[i][cuts[i, p] : cuts[i, p + 1]]
                key = (int(node[i]), piece.tobytes())
                if key not in seen:
                    seen[key] = len(seen)
                    pieces.append(piece)
                    parents.append(node[i])
                now[i] = seen[key]
            node = now
            most_rest, least_size = np.zeros(len(seen), dtype=np.int64), np.full(len(seen), np.iinfo(np.int64).max)
            np.maximum.at(most_rest, node, rest[:, p])
            np.minimum.at(least_size, node, self.sizes)
            lengths = np.array([len(x) for x in pieces])
            self.levels.append((np.concatenate(pieces), np.r_[0, np.cumsum(lengths)], np.array(parents), most_rest, least_size))
        self.leaf = node

    def similar(self, i: int, threshold: tuple[int, int] = THRESHOLD) -> np.ndarray:
        """Numbers of the sets whose Jaccard similarity to set i reaches the threshold, i included."""
        part, whole = threshold
        held = np.zeros(len(self.hashes), dtype=np.int64)
        held[self.sets[i]] = 1
        size, overlap = self.sizes[i], np.zeros(1, dtype=np.int64)
        alive = np.ones(1, dtype=bool)
        for p, (pieces, first, parents, most_rest, least_size) in enumerate(self.levels):
            nodes = np.flatnonzero(alive[parents])
            lengths = first[nodes + 1] - first[nodes]
            at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - first[nodes], lengths)
            sums = np.r_[0, np.cumsum(held[pieces[at]])]
            ends = np.cumsum(lengths)
            shared = overlap[parents[nodes]] + sums[ends] - sums[ends - lengths]
            # overlap / (a + b - overlap) >= part / whole, with all that can still be shared
            best = shared + np.minimum(self.rest[i, p], most_rest[nodes])
            good = best * (whole + part) >= part * (size + least_size[nodes])
            overlap, alive = np.zeros(len(parents), dtype=np.int64), np.zeros(len(parents), dtype=bool)
            overlap[nodes], alive[nodes[good]] = shared, True
            if not good.any():
                return np.zeros(0, dtype=np.int64)
        return np.flatnonzero(alive[self.leaf])


def spanning_links(sets: list[np.ndarray], roots: list[int], hub: int | None = None) -> list[tuple[int, int]]:
    """Links between similar sets, as many as it takes to join their components; `roots` names those known so far.

    With a hub, the number of one of the sets, only its own links are looked for, and it comes first in each.
    """
    group, links = np.unique(roots, return_inverse=True)[1], []
    if len(sets) == 2:
        part, whole = THRESHOLD
        shared = len(np.intersect1d(*sets, assume_unique=True))
        pair = (1, 0) if hub == 1 else (0, 1)
        return [pair] if shared * whole >= part * (len(sets[0]) + len(sets[1]) - shared) else []
    # Two components have a member outside the largest one between them, so only those need to walk.
    tree, walkers = PrefixTree(sets), np.flatnonzero(group != np.bincount(group).argmax()) if hub is None else [hub]
    for i in walkers:
        if (group == group[0]).all():
            break
        for j in tree.similar(i):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((int(i), int(j)))
    return links


def _join_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the roots in each group (g, x, y) of a partition that is sorted by group; a group may span batches.

    In a group whose y is HUB, all are compared with set g only.
    """
    key, nodes, roots, sets = None, [], [], []

    def links() -> pd.DataFrame:
        found = spanning_links(sets, roots, nodes.index(key[0]) if key[2] == HUB else None) if len(set(roots)) > 1 else []
        return pd.DataFrame({"a": [roots[i] for i, _ in found], "b": [roots[j] for _, j in found]}, dtype="int64")

    for batch in batches:
        for g, x, y, node, root, data in zip(*(batch[c] for c in ("g", "x", "y", "node", "root", "set")), strict=True):
            if (g, x, y) != key:
                yield links()
                key, nodes, roots, sets = (g, x, y), [], [], []
            if not nodes or nodes[-1] != node:
                nodes.append(node)
                roots.append(root)
                sets.append(np.frombuffer(data, dtype=np.uint64))
    yield links()


def _links(docs: DataFrame, meetings: DataFrame) -> DataFrame:
    """Links (a, b) between the roots of sets that met: `meetings` has (group columns g, x, y; node, rep, root)."""
    needed = meetings.select("rep", "node").distinct()
    small = needed.count() <= BROADCAST_IDS
    texts = docs.select(F.col("doc_id").alias("rep"), body().alias("t"))
    found = texts.join(F.broadcast(needed) if small else needed, "rep").select("node", "rep", "t")
    sets = found.select("node", F.pandas_udf(_set_bytes, "binary")("t").alias("set"))
    groups = meetings.join(sets, "node").select("g", "x", "y", "node", "root", "set").repartition("g", "x", "y")
    return groups.sortWithinPartitions("g", "x", "y", "node").mapInPandas(_join_groups, "a long, b long")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked to, directly or not.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Two documents are linked when their
    sets' Jaccard similarity is at least 0.75. Documents without words have no shingles and no links; neither have
    rows without doc_id, whose component_id is NULL. Repeated rows stay repeated.
    """
    shared_dir(docs.sparkSession)
    base = docs.select("doc_id", F.pandas_udf(_signature, "struct<n:long,node:long,paths:array<long>>")(body()).alias("s")).select("doc_id", "s.*").checkpoint()
    sets = base.where("doc_id IS NOT NULL AND node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("rep"), F.first("paths").alias("paths"), F.first("n").alias("n"))
    places = sets.select("node", "rep", F.explode(F.array_distinct("paths")).alias("path"))
    met = places.groupBy("path").agg(F.count("*").alias("size"), F.min("node").alias("least"), F.expr("bit_xor(xxhash64(node))").alias("members")).where("size > 1")
    # Paths on which exactly the same sets meet are one meeting place, which counts for so many `ways`.
    met = met.groupBy("members", "size", "least").agg(F.min("path").alias("path"), F.count("*").alias("ways")).drop("members", "least")
    members = places.join(met, "path").select("path", "ways", "size", "node", "rep").checkpoint()

    # First, each set is compared with one hub. The hub of a place is the set that meets most others anywhere, so it is
    # near the middle of its group; a set takes the hub that it meets most often.
    central = members.groupBy("node").agg(F.sum(F.col("ways") * F.col("size")).alias("met"))
    hubs = members.join(central, "node").groupBy("path").agg(F.max(F.struct("met", "node", "rep")).alias("hub"))
    often = members.join(hubs, "path").groupBy("node", "rep", "hub").agg(F.sum("ways").alias("ways"))
    stars = often.where("node <> hub.node").groupBy("node", "rep").agg(F.max(F.struct("ways", "hub")).alias("best"))
    stars = stars.select("node", "rep", F.col("best.hub.node").alias("g"), F.col("best.hub.rep").alias("hub_rep")).checkpoint()
    blocks = stars.groupBy("g", "hub_rep").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    dealt = stars.join(blocks.drop("hub_rep"), "g").select("g", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("x"), "node", "rep")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("x")
    meetings = dealt.unionByName(blocks.select("g", every, F.col("g").alias("node"), F.col("hub_rep").alias("rep")))
    links = _links(docs, meetings.withColumns({"y": F.lit(HUB), "root": F.col("node")}))
    # A hub meets more sets than those that took it, so links lead upwards and never round in a circle.
    roots = tops(links.select(F.col("b").alias("node"), F.col("a").alias("root")))

    # Then come the places where several components still meet. Places with the same largest component are joined, so that
    # no two sets are compared at each of their places again. Blocks of members outside that component meet all blocks;
    # its own don't meet each other.
    rooted = members.join(roots, "node", "left").select("path", "node", "rep", F.coalesce("root", "node").alias("root"))
    parts = rooted.groupBy("path", "root").agg(F.count("*").alias("n")).groupBy("path").agg(F.count("*").alias("parts"), F.max(F.struct("n", "root"))["root"].alias("g"))
    # What follows reads the joined places several times, so they are stored.
    joined = rooted.join(parts.where("parts > 1").select("path", "g"), "path").select("g", "node", "rep", "root").distinct().checkpoint()
    in_main = F.col("root") == F.col("g")
    sizes = joined.groupBy("g").agg(
        F.ceil(F.count_if(~in_main) / BLOCK_SETS).cast("int").alias("others"), F.ceil(F.count_if(in_main) / BLOCK_SETS).cast("int").alias("mains")
    )
    dealt_to = F.xxhash64("node")
    own = F.when(in_main, F.col("others") + F.pmod(dealt_to, F.col("mains"))).otherwise(F.pmod(dealt_to, F.col("others"))).cast("int")
    last = F.when(in_main, F.col("others") - 1).otherwise(F.col("others") + F.col("mains") - 1)
    pairs = joined.join(sizes, "g").select("g", "node", "rep", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    pairs = pairs.select("g", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "node", "rep", "root")
    merged = connected_components(_links(docs, pairs)).select(F.col("node").alias("root"), F.col("root").alias("top"))

    named = sets.select("node", "rep").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = named.join(merged, "root", "left").select("node", "rep", F.coalesce("top", "root").alias("top"))
    least = named.join(named.groupBy("top").agg(F.min("rep").alias("component")), "top").select("node", "component")
    return base.select("doc_id", F.col("n").alias("n_shingles"), "node").join(least, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_components(read_input(spark, root, "documents", ["doc_id", "text"]))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate component, with its columns; others go.

    Of repeated rows with this id, one stays. Rows without doc_id all stay.
    """
    first = near_duplicate_components(docs).where("doc_id = component_id").select(F.col("doc_id").alias("first_id")).distinct()
    rows = docs.select(packed(docs).alias("row"), F.col("doc_id").alias("id"))
    one = Window.partitionBy("id").orderBy(F.xxhash64("row.text"))
    kept = rows.where("id IS NOT NULL").join(first, F.col("id") == F.col("first_id")).withColumn("copy", F.row_number().over(one)).where("copy = 1")
    return unpacked(kept.select("row").unionByName(rows.where("id IS NULL").select("row")), "row", docs.columns)
