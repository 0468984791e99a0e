"""Mixing sources to target weights, by hierarchical budgeting.

A corpus is a tree, such as domain - language - source. A token budget enters at the root and is shared out level by
level in proportion to the weights of the branches. A branch that holds too few tokens gets what it has, and what it
leaves over goes to its siblings first; only what all siblings together cannot supply goes back up, to the siblings
of their parent. Each leaf then reads its documents in epochs, every epoch in its own seeded order, and stops at the
token where its budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.tables import body, packed, unpacked
from cardledger.sources.feed import read_input
from cardledger.sources.workspace import shared_dir

LEVELS = ("form", "lang", "source")
# Shares of the three text forms, and of English within each; every other branch weighs 1.
WEIGHTS = {("article",): 3.0, ("long",): 2.0, ("note",): 1.0, ("article", "en"): 2.0, ("long", "en"): 2.0}
MAX_EPOCHS = 3
BUDGET_SHARE = 0.5
ROWS_PER_SLICE = 2048


def text_form(n_tokens: Column) -> Column:
    """A document's domain for want of a better one: note, article or long, by its number of tokens."""
    return F.when(n_tokens < 200, "note").when(n_tokens < 2000, "article").otherwise("long")


def word_count(text: Column) -> Column:
    """Number of words between white space, at least 1 so that every document costs something."""
    return F.greatest(F.size(F.split(F.trim(text), r"\s+")), F.lit(1)).cast("long")


def share_budget(
    leaves: DataFrame, depth: int, weights: dict[tuple[str, ...], float], budget: float | None, share: float, max_epochs: int
) -> DataFrame:
    """Adds `budget` to leaves (path, tokens, docs), in tokens; `path` is an array of `depth` names.

    The siblings below one parent are filled like connected vessels: each gets weight times a common level, at most
    what it holds (its tokens times `max_epochs`).
    """
    paths = [F.lit("\x1f".join(k)) for k in weights]
    table = F.create_map(*[x for k, v in zip(paths, weights.values(), strict=True) for x in (k, F.lit(float(v)))]) if weights else None

    def node(k: int) -> Column:
        return F.array_join(F.slice("path", 1, k), "\x1f", "") if k else F.lit("")

    def weight(k: int) -> Column:
        return F.greatest(F.coalesce(table[node(k)], F.lit(1.0)), F.lit(0.0)) if weights else F.lit(1.0)

    open_path = F.lit(1.0)
    for k in range(1, depth + 1):
        open_path = open_path * F.signum(weight(k))
    out = leaves.withColumn("holds", F.col("tokens") * F.lit(float(max_epochs)) * open_path)
    total = out.agg(F.sum("holds").alias("holds"), F.sum("tokens").alias("tokens"))
    wanted = F.lit(float(budget)) if budget is not None else F.col("tokens") * F.lit(float(share))
    level = total.select(F.lit("").alias("parent"), F.least(wanted, F.col("holds")).alias("given"))
    for k in range(1, depth + 1):
        nodes = out.groupBy(node(k).alias("node"), node(k - 1).alias("parent"), weight(k).alias("w")).agg(F.sum("holds").alias("holds"))
        nodes = nodes.where("w > 0 AND holds > 0").join(level, "parent")
        by_fill = Window.partitionBy("parent").orderBy(F.col("holds") / F.col("w"), "node")
        before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
        after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        height = (F.col("given") - F.coalesce(F.sum("holds").over(before), F.lit(0.0))) / F.sum("w").over(after)
        nodes = nodes.withColumn("height", height)
        nodes = nodes.withColumn("height", F.max("height").over(Window.partitionBy("parent")))
        level = nodes.select(F.col("node").alias("parent"), F.least("holds", F.col("w") * F.col("height")).alias("given"))
    leaf = level.select(F.col("parent").alias("leaf"), F.col("given").alias("budget"))
    return out.withColumn("leaf", node(depth)).join(leaf, "leaf").select("leaf", "tokens", "docs", "budget")


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    tokens: Column,
    weights: dict[tuple[str, ...], float],
    budget: float | None = None,
    share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """The selected documents, with their columns and `epochs`, the number of times to read each.

    `levels` names the tree's levels from the top, `weights` gives branches a weight by their path (1 if missing, 0
    to leave a branch out), and `budget` is in tokens, or else `share` of all tokens. A NULL level value is a branch
    of its own, named "". A leaf stops at the document that reaches its budget, so it exceeds it by less than that
    document. The order within an epoch depends on the seed, the epoch and doc_id alone; rows with the same doc_id
    stay together. An existing column `epochs` is replaced. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    path = F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()])
    depth = len(levels)
    keyed = docs.select(packed(docs).alias("row"), F.col("doc_id").alias("id"), path.alias("path"), tokens.alias("n"))
    small = keyed.select("id", F.array_join("path", "\x1f", "").alias("leaf"), "path", "n").checkpoint()
    leaves = small.groupBy("path").agg(F.sum("n").alias("tokens"), F.count("*").alias("docs"))
    plan = share_budget(leaves, depth, weights, budget, share, max_epochs)
    whole = F.least(F.floor(F.col("budget") / F.col("tokens") + 1e-9), F.lit(max_epochs)).cast("int")
    plan = plan.select(
        "leaf",
        whole.alias("whole"),
        F.ceil(F.col("docs") / ROWS_PER_SLICE).alias("slices"),
        F.greatest(F.col("budget") - whole * F.col("tokens"), F.lit(0.0)).alias("rest"),
    ).checkpoint()

    # The last, partial epoch: sums over slices of its order find the slice where the budget ends, so that only
    # that slice is put in order, however many documents the leaf has.
    order = F.xxhash64(F.lit(seed), F.col("whole"), F.col("id"))
    slice_of = F.floor((order.cast("double") / F.lit(2.0**64) + 0.5) * F.col("slices"))
    rows = small.select("id", "leaf", "n").join(plan.where("rest >= 1"), "leaf").select("leaf", "rest", "n", order.alias("at"), slice_of.alias("slice"))
    sums = rows.groupBy("leaf", "rest", "slice").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("leaf").orderBy("slice"))
    ends = sums.withColumn("before", upto - F.col("n")).where("before < rest AND before + n >= rest").select("leaf", "slice", "before")
    last = rows.join(ends, ["leaf", "slice"])
    run = F.sum("n").over(Window.partitionBy("leaf").orderBy("at"))
    same = F.sum("n").over(Window.partitionBy("leaf", "at"))
    stop = last.withColumn("start", F.col("before") + run - same).where("start < rest").groupBy("leaf").agg(F.max("at").alias("stop"))

    leaf = F.array_join("path", "\x1f", "")
    chosen = keyed.withColumn("leaf", leaf).join(plan.join(stop, "leaf", "left"), "leaf")
    epochs = F.col("whole") + F.coalesce((order <= F.col("stop")).cast("int"), F.lit(0))
    chosen = chosen.select("row", epochs.alias("epochs")).where("epochs > 0")
    return unpacked(chosen, "row", docs.columns, epochs=F.col("epochs"))


def _mixed(docs: DataFrame) -> DataFrame:
    n = word_count(body())
    levels = {"form": text_form(n), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, n, WEIGHTS)


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents chosen for half the corpus' tokens at the target weights, with the epochs to read each."""
    docs = read_input(spark, root, "documents", ["doc_id", "text", "lang", "source"])
    return _mixed(docs).select("doc_id", "lang", "source", "epochs")


def mix_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The same choice over given documents, with all their columns and `epochs`."""
    return _mixed(docs)
