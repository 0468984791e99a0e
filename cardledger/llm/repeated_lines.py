"""Removal of repeated lines, by overlapping windows of three lines.

Every three consecutive lines of a document form a window, and windows overlap. A window seen before, in an earlier
document or further up in the same one, is a repeat; all lines that some repeat covers are removed. A single common
line ("Contents") is thus kept, while a repeated block goes as a whole, whatever its length.

A long line counts as several: it is cut into parts at sentence ends, and long sentences after some 100 characters. It
thus fills a window by itself, and a passage repeated inside it goes while the rest of the line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.tables import body, packed, unpacked
from cardledger.sources.feed import read_input

WINDOW = 3
# Lines of more characters are cut. A part has 125 at most, so they always give three parts.
LONG = 250
# A sentence ends a part if no other ended in the 60 characters before. Only these characters decide, so that a passage
# is cut alike wherever it stands in a line, and abbreviations make no tiny parts.
SENTENCE_END = r"""([.!?](?<=[^\s.!?] ?[^.!?]{59}.)[.!?]*["')\]]*\s+)"""
PART = r"(?:^[ \t\r]+)?(?:[^\n]{100}\S{0,24}(?:[ \t\r]+$| )?|[^\n]+)"


def _parts(text: Column) -> Column:
    """The lines of a text in order, long ones in parts: array of (at, part), where `at` is the line's number."""

    def of(line, at):
        cut = F.regexp_extract_all(F.regexp_replace(line, SENTENCE_END, "$1\n"), F.lit(PART), F.lit(0))
        parts = F.when(F.length(F.trim(line, F.lit(" \t\r"))) > LONG, cut).otherwise(F.array(line))
        return F.transform(parts, lambda part: F.struct(at.alias("at"), part.alias("part")))

    return F.flatten(F.transform(F.split(text, "\n"), of))


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """One row per window: its document, the places of its first and last part, and a 128-bit hash of its parts."""
    lines = F.transform(
        _parts(F.col("t")), lambda x, at: F.struct(at.alias("at"), F.trim(x["part"], F.lit(" \t\r")).alias("line"))
    )
    filled = docs.select("id", "th", F.filter(lines, lambda x: x["line"] != "").alias("l"))

    def of(start):
        part = [F.col("l")[start + k] for k in range(window)]
        text = [p["line"] for p in part]
        return F.struct(
            part[0]["at"].alias("first"), part[-1]["at"].alias("last"),
            F.xxhash64(*text).alias("h1"), F.xxhash64(F.lit("second"), *reversed(text)).alias("h2"),
        )

    starts = F.when(F.size("l") >= window, F.sequence(F.lit(0), F.size("l") - window))
    return filled.select("id", "th", F.explode(F.transform(starts, of)).alias("w")).select("id", "th", "w.*")


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """The packed rows with their new text, line count, number of removed lines, and whether any text went."""
    base = docs.select(packed(docs).alias("row"), F.col("doc_id").alias("id"), F.xxhash64(body()).alias("th"))
    windows = _windows(base.withColumn("t", body("row.text")), window)
    place = F.struct("id", "first", "th")
    seen = windows.groupBy("h1", "h2").agg(F.min(place).alias("origin"), F.count("*").alias("n"))
    seen = seen.where("n > 1").select("h1", "h2", "origin")
    repeats = windows.join(seen, ["h1", "h2"]).where(~place.eqNullSafe(F.col("origin")))
    cuts = repeats.groupBy(F.col("id").alias("cut_id"), F.col("th").alias("cut_th")).agg(
        F.collect_set(F.struct("first", "last")).alias("cuts")
    )
    covered = F.flatten(F.transform("cuts", lambda c: F.sequence(c["first"], c["last"])))
    text = body("row.text")
    found = base.join(cuts, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("th") == F.col("cut_th")), "left").select(
        "row", F.size(F.split(text, "\n")).alias("n_lines"), covered.alias("covered"),
        F.when(F.col("cuts").isNotNull(), _parts(text)).alias("parts"),
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("covered"))
    left = F.when(F.col("parts").isNotNull(), F.transform(left, lambda i: F.col("parts")[i]))
    found = found.select("row", "n_lines", left.alias("left"))

    def with_break(x, i):
        return F.concat(F.when(x["at"] > F.get("left", i - 1)["at"], "\n").otherwise(""), x["part"])

    changed = F.col("left").isNotNull()
    text = F.when(changed, F.array_join(F.transform("left", with_break), "")).otherwise(F.col("row.text"))
    lines_left = F.size(F.array_distinct(F.transform("left", lambda x: x["at"])))
    removed = F.when(changed, F.col("n_lines") - lines_left).otherwise(0)
    new = F.struct(text.alias("text"), "n_lines", removed.alias("n_removed"), changed.alias("changed"))
    # As a generated row, the new text is computed once. A later filter on a plain column would move below the steps above
    # and repeat them for every line.
    return found.select("row", F.explode(F.array(new)).alias("new")).select("row", "new.*")


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Replaces `text` by what no repeated window covers, and adds `n_lines` and `n_removed`.

    "Earlier" means a smaller doc_id, then a smaller line number; a NULL doc_id comes first. Lines are compared
    without white space at their ends, and blank lines are skipped when windows are formed, but go with a block
    that surrounds them. Documents with fewer than three filled lines, none of them long, stay as they are. `n_removed`
    counts the lines that went as a whole; a long line may also lose just some of its sentences. A row that repeats another
    row's doc_id and text counts as the same document and gets the same result. NULL texts stay NULL. Existing
    columns named n_lines or n_removed are replaced.
    """
    cut = _cut(docs, window)
    return unpacked(cut, "row", docs.columns, **{c: F.col(c) for c in ("text", "n_lines", "n_removed")})


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the text that is left, and how many of its lines were removed."""
    docs = read_input(spark, root, "documents", ["doc_id", "text"])
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def keep_first_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without repeated lines; those of which no text is left go. `n_chars` follows the text."""
    cut = _cut(docs, WINDOW).where(~F.col("changed") | (F.trim("text", F.lit(" \n\t\r")) != ""))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("changed"), F.length("text")).otherwise(F.col("row.n_chars"))
    return unpacked(cut, "row", docs.columns, **changed)
