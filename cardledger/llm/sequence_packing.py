"""Packs tokenized documents into training sequences of one length, by best fit with a bounded number of open ones.

Every piece goes into the open sequence with the least free space that still holds it. A bit for each amount of free
space tells which amounts are there, so that one is found without a search. If more than `OPEN` sequences are open, the
fullest one closes first, which wastes least.

The pieces are dealt into blocks of as many tokens as all open sequences hold together, and each block is packed on its
own, longest pieces first. Hardly a sequence then closes before it is full, and a block ends with about one that isn't.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardledger.llm.tables import body
from cardledger.sources.feed import read_input
from cardledger.sources.workspace import shared_dir

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
SIGNS = ".,;:!?"
# The id that ends every document.
END = 1
CAPACITY = 4096
OPEN = 4096
TEXTS_AT_ONCE = 500
KNOWN_WORDS = 1_000_000
ID_BYTES = 4

DETAILS = ["piece", "start", "length", "ids_crc32"]
PIECES = "id string, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of texts, for vocabularies of lower-case words that drop white space.

    Such a text's ids are those of its words in turn, so each word is encoded once and then remembered.
    """

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        owners = np.array(encoded.word_ids, dtype=np.int64)
        return self._cut(words, encoded.ids, np.searchsorted(owners, np.arange(len(words)), side="right"))

    def _encode_letters(self, words: list[str]) -> dict[str, bytes] | None:
        """Encodes words as one text, which is faster: the tokens that end words tell where each ends.

        None if some word has several ends, as letters can that fall apart in lower case.
        """
        encoded = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids
        ends = np.flatnonzero(self.ends_word[encoded]) + 1
        return self._cut(words, encoded, ends) if len(ends) == len(words) else None

    @staticmethod
    def _cut(words: list[str], ids: list[int], ends: np.ndarray) -> dict[str, bytes]:
        held, ends = np.array(ids, dtype="<u4").tobytes(), (ends * ID_BYTES).tolist()
        return {w: held[a:b] for w, a, b in zip(words, [0, *ends], ends, strict=False)}

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > KNOWN_WORDS:
            self.known.clear()
        # Signs at the end of a word are tokens of their own, so "Word" and "word," take their ids from "word".
        stems, signs = {}, set()
        for word in words:
            if word not in self.known:
                low = word.lower() if word.isascii() else word
                stem = low.rstrip(SIGNS)
                stems[word] = stem if stem[-1:].isalnum() and stem[-1:].isascii() else low
                signs.add(low[len(stems[word]) :])
        new = {s for s in stems.values() if s not in self.known}
        letters = [s for s in new if s.isalpha()]
        self.known.update(self._encode_letters(letters) or self._encode(letters))
        self.known.update(self._encode([s for s in new.union(signs) if not s.isalpha()]))
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem) :]]

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self._learn(set().union(*split))
        return (b"".join(map(self.known.__getitem__, words)) for words in split)


def document_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of every document: doc_id, piece, start, length and the CRC-32 of the piece's ids.

    A document is the ids of its text and one that ends it, so a NULL or empty text has one token. Only documents of
    more than `capacity` tokens are cut, into pieces of that length; the last may be shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, width = WordTokenizer(shared.value), capacity * ID_BYTES
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some, rows = batch.iloc[at : at + TEXTS_AT_ONCE], []
                for doc, ids in zip(some["id"], tokenizer.ids(some["t"].tolist()), strict=True):
                    ids += END.to_bytes(ID_BYTES, "little")
                    for piece, first in enumerate(range(0, len(ids), width)):
                        part = ids[first : first + width]
                        rows.append((doc, piece, first // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)))
                yield pd.DataFrame(rows, columns=["id", *DETAILS])

    # Pandas would turn ids into floats where one is NULL; as text they keep all digits.
    cut_up = docs.select(F.col("doc_id").cast("string").alias("id"), body().alias("t")).mapInPandas(cut, PIECES)
    return cut_up.select(F.col("id").cast("long").alias("doc_id"), *DETAILS)


class OpenSequences:
    """The sequences that still take pieces, by their free space."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        # Bit f is set while a sequence with f free tokens is open.
        self.bits = 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.started = self.open = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece of this length, and the piece's place in it."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.started
            self.started += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.capacity - free


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, most_open: int = OPEN) -> DataFrame:
    """Adds sequence_id and offset to stored pieces; sequences hold at most `capacity` tokens, without gaps.

    `pieces` must give the same rows each time it is read, as a stored table or a checkpoint does. Repeated rows are
    pieces of their own. An empty table gives an empty one.
    """
    tokens = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    blocks = max(1, round(tokens / (capacity * most_open)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, bins = None, None
        for batch in batches:
            placed = []
            for own, length in zip(batch["block"].tolist(), batch["length"].tolist(), strict=True):
                if own != block:
                    block, bins = own, OpenSequences(capacity, most_open)
                sequence, offset = bins.place(length)
                placed.append((block << 32 | sequence, offset))
            at = pd.DataFrame(placed, columns=["sequence_id", "offset"], index=batch.index, dtype="int64")
            yield pd.concat([batch.drop(columns="block"), at], axis=1)

    dealt = pieces.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)))
    longest_first = dealt.repartition("block").sortWithinPartitions("block", F.desc("length"), "doc_id", "piece")
    rows = longest_first.select(F.col("doc_id").cast("string").alias("id"), *DETAILS, "block")
    placed = rows.mapInPandas(pack, PLACED)
    return placed.select(F.col("id").cast("long").alias("doc_id"), *DETAILS, "sequence_id", "offset")


def read_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file, by default `VOCABULARY_FILE` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 4096 tokens."""
    shared_dir(spark)
    pieces = document_pieces(read_input(spark, root, "documents", ["doc_id", "text"]), read_vocabulary())
    return pack_pieces(pieces.checkpoint())
