"""Connected components and tree tops of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.sources.workspace import shared_dir


def tops(parents: DataFrame) -> DataFrame:
    """Table (node, root) in which each node of `parents` (node, root: its parent) has the top of its tree as root.

    Each node has one parent at most, and no way leads back to its start. Tops themselves have no row. Every round
    doubles the distance a node looks up, so a logarithmic number of rounds does.
    """
    shared_dir(parents.sparkSession)
    known = parents.select("node", "root").checkpoint()
    while True:
        above = known.select(F.col("node").alias("root"), F.col("root").alias("above"))
        raised = known.join(above, "root", "left").checkpoint()
        if raised.where("above IS NOT NULL").isEmpty():
            return known
        known = raised.select("node", F.coalesce("above", "root").alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """Table (node, root) of all nodes in `links` (a, b); the root is the smallest node of the component.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger neighbours, and
    then to its smaller ones. Each step is a grouped minimum and a join, so no node's neighbours are ever gathered,
    and paths shrink to stars in a logarithmic number of rounds.
    """
    shared_dir(links.sparkSession)

    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        # In each pair a > b. To the larger neighbours, this leaves as many pairs as there were.
        both = [F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in ("ab", "ba")]
        ways = pairs.select(F.inline(F.array(*both)))
        least = ways.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        pairs = pairs.join(least, F.col("b") == F.col("u")).select("a", F.col("m").alias("b"))
        # To the smaller ones, and to the node itself.
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        handed = F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct(F.col("a").alias("a"), F.col("m").alias("b")))
        pairs = pairs.join(least, "a").select(F.inline(handed)).where("a <> b").distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())
