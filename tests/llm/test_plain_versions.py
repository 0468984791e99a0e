"""Reports on documents against plain Python versions, over odd rows and random texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cardledger.llm import contamination, personal_data, repeated_lines, secret_scan
from tests.conftest import data_dir

# The basic kinds of personal data: what a match must look like.
PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRETS = {
    "assign": r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def accepted(kind: str, m: re.Match) -> bool:
    digits = re.sub("[^0-9]", "", m[0])
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
        "assign": lambda: len(m[2]) >= 12,
        "access": lambda: len(m[0]) >= 18,
        "hex": lambda: len(m[0]) >= 16,
    }[kind]()


def expected(kinds: dict[str, str], text: str | None) -> tuple:
    """Number of spans of each kind, and the digest of all."""
    spans = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern) in enumerate(kinds.items())
                   for m in re.finditer(pattern, text or "") if accepted(kind, m))
    counts = [sum(s[1] == rank for s in spans) for rank in range(len(kinds))]
    return *counts, hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    """Every text of the odd documents, and random ones of pieces that nearly form a match."""
    rng = random.Random(4)
    pieces = ["1", "25", "255", "256", "4111111111111111", "4111 1111-1111 1111", "0000", ".", "-", " ", "  ", "+", "+4", "(", ")", "@", "a.b",
              "x-1", "é", "😀", "\n", "\r\n", "\x0b", "token", "API_KEY", "apikey", '"', "'", ":", "=", "abcdef0123", "AKIA", "ZZ99ZZ99ZZ", "Secret", "/", "ſecret", "٣"]
    random_texts = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(1500)]
    found = [r["text"] for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("text").collect()]
    return dict(enumerate([*found, *random_texts, None, ""]))


@pytest.mark.parametrize(("report", "kinds"), [(personal_data.personal_data_report, PERSONAL), (secret_scan.secrets_report, SECRETS)])
def test_basic_spans_equal_plain_matches(spark, scratch, texts, report, kinds):
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    columns = ["doc_id", *[f"n_{k}" for k in kinds], "base_sha256"]
    found = {r[0]: tuple(r)[1:] for r in report(spark, scratch).select(*columns).collect()}
    wrong = {i: t for i, t in texts.items() if found.pop(i) != expected(kinds, t)}
    assert not wrong and not found


def without_repeats(docs: dict[int, str]) -> dict[int, tuple[str, int, int]]:
    """What is left of each text, its number of lines and of those removed; a window of three filled lines may stay once."""
    seen, left = set(), {}
    for i, text in sorted(docs.items()):
        lines, gone = text.split("\n"), set()
        filled = [k for k, line in enumerate(lines) if line.strip(" \t\r")]
        for places in zip(filled, filled[1:], filled[2:]):
            window = tuple(lines[k].strip(" \t\r") for k in places)
            if window in seen:
                gone.update(range(places[0], places[2] + 1))
            seen.add(window)
        left[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone), len(lines), len(gone)
    return left


def test_repeated_lines_equal_a_plain_search(spark):
    rng = random.Random(8)
    lines = ["a", "b ", " c", "d\r", "", "  ", "Contents"]
    docs = {i: "\n".join(rng.choices(lines, k=rng.randrange(14))) for i in range(300)}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in repeated_lines.remove_repeated_lines(table).collect()}
    assert found == without_repeats(docs)


def fewest_edits(passage: str, text: str) -> int:
    """Edits that turn the passage into the part of the text nearest to it."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(last + (c != d), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_passages_equal_a_plain_alignment(spark):
    rng = random.Random(12)

    def letters(n):
        return "".join(rng.choices("abcd", k=n))

    def edited(text, edits):
        for _ in range(edits):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "a", text[at] + "b"]) + text[at + 1 :]
        return text

    # Lengths from one q-gram up; copies with up to two edits too many, also at the very start and end of a text.
    passages = {i: letters(n) for i, n in enumerate([10, 19, 20, 40, 75, 130])}
    docs = {}
    for i in range(150):
        passage = passages[rng.randrange(len(passages))]
        docs[i] = letters(rng.choice([0, 3, 90])) + edited(passage, rng.randrange(int(len(passage) * 0.08) + 3)) + letters(rng.choice([0, 2, 60]))
    allowed = {i: min(int(len(p) * 0.08), len(p) // 10 - 1) for i, p in passages.items()}
    expected_edits = {i: {k: e for k, p in passages.items() if (e := fewest_edits(p, t)) <= allowed[k]} for i, t in docs.items()}
    tables = [spark.createDataFrame(list(rows.items()), f"{key} long, text string") for key, rows in (("doc_id", docs), ("item_id", passages))]
    found = {r["doc_id"]: {f["item_id"]: f["edits"] for f in r["found"]} for r in contamination.find_passages(*tables).collect()}
    assert found == expected_edits and 0 < sum(map(len, found.values()))
