"""Removal of text that repeats anywhere in the corpus, by comparing the windows that share a sampled gram.

Every 200-byte string that occurs twice is removed wherever it occurs. No suffixes
are sorted: each 200-byte window is filed under the 32-byte gram in it with the smallest hash, so equal windows always
come under equal grams. Neighbouring windows under one gram form a stretch, and stretches are compared in three steps:

1. Initial buckets hold the stretches of one gram. A bucket of one is done: nothing in it repeats.
2. Buckets are sorted by a hash of each stretch's whole text. Stretches that are equal throughout repeat throughout.
3. Only where a bucket still holds different texts, one of each kind is cut into its single windows, which are
   compared by their hashes. These are the ends of repeated passages. A small bucket is compared in one task; the
   windows of a large one, such as that of a phrase in every document, are dealt out by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.hashing import RollingHash, mixed
from cardledger.llm.tables import body, packed, unpacked
from cardledger.sources.feed import read_input
from cardledger.sources.workspace import shared_dir

WIDTH = 200
GRAM = 32
GRAMS = WIDTH - GRAM + 1
BYTES_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 500
# Buckets of more stretches are compared by many tasks. One of this size takes some 50 MB in a task.
LARGE_BUCKET = 5_000
# Spans go to all executors up to this many (about 40 bytes each); beyond it the texts are shuffled to them.
BROADCAST_SPANS = 2_000_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[: len(values) - span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def stretches(raw: np.ndarray, rolling: RollingHash) -> tuple[np.ndarray, ...]:
    """Gram hash, text hash, first and last window of each stretch, and whether its gram comes twice in the text."""
    if len(raw) < WIDTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    grams = mixed(rolling.of(raw).windows(GRAM))
    least = _least(grams, GRAMS)
    first = np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1]
    last = np.r_[first[1:], len(least)] - 1
    # A periodic text keeps one gram for long; cut such stretches to the length of ordinary ones.
    pieces = (last - first) // GRAMS + 1
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first, last = np.repeat(first, pieces) + nth * GRAMS, np.repeat(last, pieces)
    last = np.minimum(last, first + GRAMS - 1)
    gram = least[first]
    known = np.unique(gram)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    twice = np.bincount(at[known[at] == grams], minlength=len(known)) > 1
    text = mixed(rolling.parts(first, last + WIDTH) + (last - first).astype(np.uint64))
    return gram.view(np.int64), text.view(np.int64), first, last, twice[np.searchsorted(known, gram)]


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)


def _stretches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    rolling, names = RollingHash(), ("gram", "text", "first", "last", "twice")
    for texts in batches:
        for k in range(0, len(texts), TEXTS_AT_ONCE):
            found = (stretches(_bytes(t), rolling) for t in texts.iloc[k : k + TEXTS_AT_ONCE])
            yield pd.Series([[dict(zip(names, s, strict=True)) for s in zip(*(x.tolist() for x in f), strict=True)] for f in found])


def _cut_out(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The bytes of each stretch, from its first window to the end of its last."""
    raws = (t.encode("utf-8", "replace") for t in texts)
    return pd.Series([[raw[s["first"] : s["last"] + WIDTH] for s in todo] for raw, todo in zip(raws, spans, strict=True)])


def repeated_windows(regions: list[bytes], rolling: RollingHash) -> list[tuple[int, int, int]]:
    """Runs of windows that occur twice among the regions: (region, first, last)."""
    sizes = np.array([len(r) for r in regions])
    offsets = np.cumsum(sizes) - sizes
    counts = sizes - WIDTH + 1
    region = np.repeat(np.arange(len(regions)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = rolling.of(np.frombuffer(b"".join(regions), dtype=np.uint8)).windows(WIDTH)[start + offsets[region]]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(hashes) + 1, dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(region[at]) > 0))
    return [(int(region[a]), int(start[a]), int(start[b])) for a, b in zip(at[np.r_[0, breaks + 1]], at[np.r_[breaks, len(at) - 1]], strict=True)] if len(at) else []


def _refine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated windows of the stretches in a partition sorted by gram, some whole buckets at a time."""
    rolling, held, size, gram = RollingHash(), [], 0, None

    def found() -> pd.DataFrame:
        runs = repeated_windows([h[2] for h in held], rolling) if held else []
        rows = [(held[i][0], held[i][1] + a, held[i][1] + b) for i, a, b in runs]
        return pd.DataFrame(rows, columns=["doc", "first", "last"]).astype("int64")

    for batch in batches:
        for row in zip(batch["gram"], batch["doc"], batch["first"], batch["region"], strict=True):
            if row[0] != gram and size > BYTES_AT_ONCE:
                yield found()
                held, size = [], 0
            gram = row[0]
            held.append(row[1:])
            size += len(row[3])
    yield found()


def _window_hashes(regions: pd.Series) -> pd.Series:
    """The hashes of all windows of each stretch."""
    rolling = RollingHash()
    return pd.Series([rolling.of(np.frombuffer(r, dtype=np.uint8)).windows(WIDTH).view(np.int64) for r in regions])


def _repeated_anywhere(regions: DataFrame) -> DataFrame:
    """The windows that occur twice among the stretches, however many share a gram."""
    hashes = F.posexplode(F.pandas_udf(_window_hashes, "array<long>")("region")).alias("nth", "hash")
    windows = regions.select("doc", "gram", "first", hashes)
    twice = windows.groupBy("gram", "hash").count().where("count > 1").select("gram", "hash")
    at = (F.col("first") + F.col("nth")).alias("first")
    return windows.join(twice, ["gram", "hash"]).select("doc", at, at.alias("last"))


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, todo in zip(texts, spans, strict=True):
        raw = _bytes(text)
        steps = np.zeros(len(raw) + 1, dtype=np.int64)
        np.add.at(steps, [s["first"] for s in todo], 1)
        np.add.at(steps, [s["last"] + WIDTH for s in todo], -1)
        covered = np.cumsum(steps[:-1]) > 0
        starts = covered & ~np.r_[False, covered[:-1]] if len(raw) else covered
        rows.append((raw[~covered].tobytes(), len(raw), int(covered.sum()), int(starts.sum())))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def _joined(spans: DataFrame) -> DataFrame:
    """Spans (doc, first, last) with those that touch or overlap made one."""
    order = Window.partitionBy("doc").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    run = F.sum((F.col("first") > F.coalesce(F.col("before") + 1, F.lit(-1))).cast("int")).over(order)
    return spans.withColumn("before", before).withColumn("run", run).groupBy("doc", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def _by_document(spans: DataFrame) -> DataFrame:
    """The spans of each document, ready to be joined to its text."""
    grouped = spans.groupBy("doc").agg(F.collect_list(F.struct(*[c for c in spans.columns if c != "doc"])).alias("spans")).checkpoint()
    total = grouped.agg(F.sum(F.size("spans"))).first()[0] or 0
    return F.broadcast(grouped) if total <= BROADCAST_SPANS else grouped


def _regions(base: DataFrame, sent: DataFrame) -> DataFrame:
    """The bytes of the stretches in `sent`, taken from their documents."""
    asked = _by_document(sent.select("doc", "gram", "first", "last"))
    cut = base.select("doc", "t").join(asked, "doc").select("doc", F.explode(F.arrays_zip("spans", F.pandas_udf(_cut_out, "array<binary>")("t", "spans").alias("regions"))).alias("s"))
    return cut.select("doc", F.col("s.spans.gram").alias("gram"), F.col("s.spans.first").alias("first"), F.col("s.regions").alias("region"))


def remove_repeated_text(docs: DataFrame, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Adds `kept`, the UTF-8 bytes left of `text`, with `n_bytes`, `n_removed` and `n_spans` (removed runs).

    A byte goes if some 200-byte string that covers it also starts elsewhere, in any document or in the same one;
    strings are judged on the input, so no copy is spared. Matches never cross documents. NULL texts count as empty;
    texts under 200 bytes stay whole. Repeated rows are copies of each other like any two documents. Existing columns
    with the new names are replaced. `large_bucket` only decides how the work is dealt out, not the result.
    """
    shared_dir(docs.sparkSession)
    base = docs.select(packed(docs).alias("row"), body().alias("t")).withColumn("doc", F.xxhash64("row.doc_id", "t"))
    rows = base.select("doc", F.explode(F.pandas_udf(_stretches, "array<struct<gram:long,text:long,first:int,last:int,twice:boolean>>")("t")).alias("s")).select("doc", "s.*").repartition("gram")
    bucket, equal = Window.partitionBy("gram"), Window.partitionBy("gram", "text")
    rows = rows.withColumns({
        "equals": F.count("*").over(equal),
        "nth": F.row_number().over(equal.orderBy("doc", "first")),
        "large": F.count("*").over(bucket) > large_bucket,
        "low": F.min("text").over(bucket), "high": F.max("text").over(bucket),
    })
    whole, mixed_bucket = F.col("equals") > 1, (F.col("low") != F.col("high")) | F.col("twice")
    sent = (F.col("nth") == 1) & mixed_bucket
    rows = rows.where(whole | sent).select("doc", "gram", "first", "last", whole.alias("whole"), sent.alias("sent"), "large").checkpoint()

    ends = _regions(base, rows.where("sent and not large")).repartition("gram").sortWithinPartitions("gram").mapInPandas(_refine, "doc long, first int, last int")
    large = rows.where("sent and large")
    if not large.isEmpty():
        ends = ends.union(_repeated_anywhere(_regions(base, large)))

    spans = _by_document(_joined(rows.where("whole").select("doc", "first", "last").union(ends)))
    todo = F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>"))
    done = base.join(spans, "doc", "left").select("row", F.pandas_udf(_without, "struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")("t", todo).alias("new"))
    return unpacked(done, "row", docs.columns, **{c: F.col("new")[c] for c in ("kept", "n_bytes", "n_removed", "n_spans")})


def text_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and a digest of the bytes left."""
    done = remove_repeated_text(read_input(spark, root, "documents", ["doc_id", "text"]))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
