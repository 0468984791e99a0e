"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

Everything is a built-in Spark expression. `split` gives the text between the matches of a pattern and
`regexp_extract_all` the matches, so running sums of their lengths are the matches' positions. The patterns use
possessive repeats and start only where a run of their characters starts, which keeps them linear on any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.tables import body, packed, unpacked
from cardledger.sources.feed import read_input

_LOCAL, _LABEL = "A-Za-z0-9._%+-", "A-Za-z0-9-"

# Kind: pattern, test of a match `m`, score before context, context words that raise it.
KINDS = {
    "email": (
        rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[{_LABEL}]++(?:\.[{_LABEL}]++)++", "true", 0.9, "mail|contact|write",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(m, '[.]'), p -> length(ltrim('0', p)) <= 3 AND coalesce(try_cast(ltrim('0', p) AS int), 0) <= 255)",
        0.6, "address|host|server|ip",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        "length(translate(m, ' -', '')) BETWEEN 14 AND 19 AND luhn_check(translate(m, ' -', ''))",
        0.8, "card|visa|credit|payment",
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]", "length(translate(m, '+ ().-', '')) BETWEEN 10 AND 15", 0.7, "phone|call|tel|mobile",
    ),
    # An account number: its digits, letters counting from A = 10, leave 1 when divided by 97.
    "iban": (
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "aggregate(split(concat(substr(replace(m, ' ', ''), 5), left(m, 4)), ''), 0, (r, c) -> CASE WHEN c = '' THEN r"
        " WHEN c <= '9' THEN (r * 10 + ascii(c) - 48) % 97 ELSE (r * 100 + ascii(c) - 55) % 97 END) = 1",
        0.8, "iban|account|bank",
    ),
    # No checksum exists for these, so only a context word lifts them over the threshold.
    "national_id": (
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "true", 0.3, "ssn|social security|national id|tax id",
    ),
}
BASE = ("email", "ip", "card", "phone")
REPORT_FROM = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
# A text without this character has no match of the kind; all kinds but e-mail also need a digit.
NEEDS = {"email": "@", "ip": ".", "phone": "+", "national_id": "-"}


def _sql(value: str) -> str:
    return "r'" + value.replace("'", "''") + "'" if "'" not in value else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spans(kind: str, text: str) -> Column:
    """Accepted spans of one kind: struct(start, rank, end, kind, score), in code points, end exclusive."""
    pattern, test, score, words = KINDS[kind]
    rank = list(KINDS).index(kind)
    bonus = f"if(lower(right(x.`0`, {CONTEXT_CHARS})) RLIKE {_sql('(?:' + words + ')')}, {CONTEXT_BONUS}D, 0D)"
    empty = "CAST(array() AS array<struct<start:int,rank:int,end:int,kind:string,score:double>>)"
    span = (
        f"named_struct('start', a.at + length(x.`0`), 'rank', {rank}, 'end', a.at + length(x.`0`) + length(x.`1`),"
        f" 'kind', '{kind}', 'score', least({score}D + {bonus}, 1D))"
    )
    accepted = f"({test.replace('(m,', '(x.`1`,').replace(', m)', ', x.`1`)')})"
    needed = f"contains({text}, '{NEEDS.get(kind, '')}')" + ("" if kind == "email" else " AND has_digit")
    return F.expr(
        f"CASE WHEN {needed} THEN aggregate(arrays_zip(split({text}, {_sql(pattern)}, -1), regexp_extract_all({text}, {_sql(pattern)}, 0)),"
        f" named_struct('at', 0, 'found', {empty}),"
        f" (a, x) -> if(x.`1` IS NULL, a, named_struct('at', a.at + length(x.`0`) + length(x.`1`),"
        f" 'found', if({accepted}, concat(a.found, array({span})), a.found))), a -> a.found) ELSE {empty} END"
    )


def find_personal_data(docs: DataFrame, report_from: float = REPORT_FROM) -> DataFrame:
    """Adds `pii`, the spans found in `text` in order: array of (start, rank, end, kind, score).

    Spans whose score stays below `report_from` are left out; e-mail addresses, IP addresses, cards and phone numbers
    always reach it. NULL and empty texts have none. An existing column `pii` is replaced.
    """
    found = docs.select(packed(docs).alias("row"), body().alias("t")).withColumn("has_digit", F.col("t").rlike("[0-9]"))
    found = found.select("row", *[_spans(k, "t").alias(k) for k in KINDS])
    spans = F.filter(F.sort_array(F.concat(*[F.col(k) for k in KINDS])), lambda s: s["score"] >= report_from)
    return unpacked(found.select("row", spans.alias("pii")), "row", docs.columns, pii=F.col("pii"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of spans of each kind, all spans as text, and a digest of the four basic kinds."""
    found = find_personal_data(read_input(spark, root, "documents", ["doc_id", "text"])).select("doc_id", "pii")
    base = F.filter("pii", lambda s: s["kind"].isin(*BASE))
    kinds = F.transform("pii", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in BASE]
    counts = [(F.size("pii") - n).cast("long").alias(f"n_{k}") for k, n in zip(BASE, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("pii")).alias("spans"))
