"""Token counts that follow edits without encoding a text again.

A byte-pair encoder first splits a text into pre-tokens (words, numbers, runs of signs) and encodes each on its own,
so a text's count is the sum over its pre-tokens. Each document keeps a segment tree of these sums: a leaf covers a run
of pre-tokens, an inner node two nodes below it. An edit can change the split only from the pre-token before it until
the new split meets an old leaf boundary again. Only that part is encoded; the sums above its leaves are then updated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.tables import body, packed, unpacked
from cardledger.sources.feed import read_input

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the encoder behind RANKS_FILE splits texts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEAF_PRETOKENS = 64
TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITS = "array<struct<start:int,end:int,text:string>>"


class Encoder:
    """Counts the tokens of pre-tokens; counts of recent ones are remembered."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
        self.split = regex.compile(SPLIT)
        encode = tiktoken.Encoding("counts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.count = lru_cache(maxsize=200_000)(lambda pretoken: len(encode(pretoken)))

    def pretokens(self, text: str, start: int = 0) -> Iterator[str]:
        return (m[0] for m in self.split.finditer(text, start))


class TokenTree:
    """Characters and tokens below every node. Node 1 is the root, node i has children 2i and 2i + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, encoder: Encoder) -> TokenTree:
        pretokens = encoder.split.findall(text)
        n = max(1, -(-len(pretokens) // LEAF_PRETOKENS))
        size = 1 << (n - 1).bit_length()
        sums = []
        for count in (len, encoder.count):
            each = np.fromiter(map(count, pretokens), dtype=np.int32, count=len(pretokens))
            nodes = np.zeros(2 * size, dtype=np.int32)
            if len(each):
                nodes[size : size + n] = np.add.reduceat(each, np.arange(0, len(each), LEAF_PRETOKENS))
            width = size
            while width > 1:
                nodes[width // 2 : width] = nodes[width : 2 * width].reshape(-1, 2).sum(axis=1)
                width //= 2
            sums.append(nodes)
        return cls(*sums)

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds the character, and the leaf's first character."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if char >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more_chars
            self.tokens[leaf] += more_tokens
            leaf //= 2

    def edit(self, text: str, start: int, end: int, new: str, encoder: Encoder) -> tuple[str, int]:
        """Replaces text[start:end] by `new`; returns the new text and how many characters were encoded."""
        edited = text[:start] + new + text[end:]
        # The pre-token that ends right before the edit, and one more sign of look-ahead, can depend on it.
        first, at = self.leaf_at(max(start - 2, 0))
        shift = len(edited) - len(text)
        leaf, old_end = first, at + int(self.chars[first])
        position, tokens = at, 0
        for pretoken in encoder.pretokens(edited, at):
            while old_end < end or old_end + shift < position:
                if leaf + 1 >= len(self.chars):
                    break
                leaf += 1
                old_end += int(self.chars[leaf])
            if position == old_end + shift and old_end >= end and position > at:
                break
            position += len(pretoken)
            tokens += encoder.count(pretoken)
        else:
            leaf = len(self.chars) - 1
        for emptied in range(first + 1, leaf + 1):
            if self.chars[emptied]:
                self._set(emptied, 0, 0)
        self._set(first, position - at, tokens)
        return edited, position - at


def read_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """The encoder's vocabulary file, by default `RANKS_FILE` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def _tree_row(tree: TokenTree) -> dict:
    return {"chars": tree.chars, "tokens": tree.tokens}


def with_token_trees(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Adds `token_tree`, whose node 1 holds the text's characters and tokens. NULL texts count as empty, with 0 tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf(TREE)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for texts in batches:
            yield pd.DataFrame([_tree_row(TokenTree.of(t, encoder)) for t in texts], columns=["chars", "tokens"])

    built = docs.select(packed(docs).alias("row"), build(body()).alias("tree"))
    return unpacked(built, "row", docs.columns, token_tree=F.col("tree"))


def apply_edits(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Applies each row's `edits` to `text` and `token_tree`, and adds `n_encoded`, the characters encoded again.

    `edits` holds (start, end, text), in code points of the text before any edit, not overlapping, in any order.
    NULL or no edits leave the row as it is. An existing column `n_encoded` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf(f"struct<text:string,tree:{TREE},n:int>")
    def edit(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for texts, trees, edits in batches:
            out = []
            for text, chars, tokens, todo in zip(texts, trees["chars"], trees["tokens"], edits, strict=True):
                tree, n = TokenTree(np.array(chars, dtype=np.int32), np.array(tokens, dtype=np.int32)), 0
                for e in sorted(todo, key=lambda e: (e["start"], e["end"]), reverse=True):
                    text, more = tree.edit(text, e["start"], e["end"], e["text"] or "", encoder)
                    n += more
                out.append((text, _tree_row(tree), n))
            yield pd.DataFrame(out, columns=["text", "tree", "n"])

    todo = F.coalesce(F.col("edits").cast(EDITS), F.array().cast(EDITS))
    changed = F.when(F.size(todo) > 0, edit(body(), F.col("token_tree"), todo))
    done = docs.select(packed(docs).alias("row"), changed.alias("new"))
    return unpacked(
        done, "row", docs.columns,
        text=F.when(F.col("new").isNull(), F.col("row.text")).otherwise(F.col("new.text")),
        token_tree=F.coalesce("new.tree", "row.token_tree"),
        n_encoded=F.coalesce("new.n", F.lit(0)),
    )


def masking_edits(text: Column, pattern: str, mask: str) -> Column:
    """One edit for each match of the pattern, which puts `mask` in its place."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(EDITS).alias("edits"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["0"])
        end = start + F.length(x["1"])
        edit = F.struct(start.alias("start"), end.alias("end"), F.lit(mask).alias("text"))
        grown = F.struct(end.alias("at"), F.concat(done["edits"], F.array(edit)).alias("edits"))
        return F.when(x["1"].isNull(), done).otherwise(grown)

    return F.aggregate(F.arrays_zip(gaps, hits), none, step, lambda done: done["edits"])


def token_counts_after_masking(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every document before and after its numbers of five or more digits are masked."""
    docs, ranks = read_input(spark, root, "documents", ["doc_id", "text"]), read_ranks(spark, ranks_path)
    trees = with_token_trees(docs, ranks).withColumn("edits", masking_edits(body(), "[0-9]{5,}", "<number>"))
    before = trees.withColumn("n_tokens", F.col("token_tree.tokens")[1])
    return apply_edits(before, ranks).select(
        "doc_id", "n_tokens", F.col("token_tree.tokens")[1].alias("n_tokens_masked"), F.size("edits").alias("n_edits"), "n_encoded"
    )
