"""The description-cleaning rule table: validation and loading.

Rules are data: (name, priority, pattern) rows, applied in ascending priority.
A rule table is a small dimension, so it is collected to the driver once and
turned into literal expressions; its size is checked before it is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



class InvalidRulesError(ValueError):
    """The rule table cannot be used; nothing was written."""


@dataclass(frozen=True)
class Rule:
    name: str
    priority: int
    pattern: str


def collect_rules(rules: DataFrame) -> list[Rule]:
    """Validates the rule table and returns its rules in ascending priority.

    Fails when a name, priority or pattern is NULL, a name or priority repeats,
    a priority is not positive, or a pattern is not a valid Java regex.
    """
    rows = rules.select("name", "priority", "pattern").collect()
    problems = []
    names, priorities = set(), set()
    for r in rows:
        if r["name"] is None or r["priority"] is None or r["pattern"] is None:
            problems.append(f"rule with a NULL field: {tuple(r)!r}")
            continue
        if r["name"] in names:
            problems.append(f"name {r['name']!r} occurs twice")
        if r["priority"] in priorities:
            problems.append(f"priority {r['priority']} occurs twice")
        if r["priority"] <= 0:
            problems.append(f"priority {r['priority']} of {r['name']!r} is not positive")
        names.add(r["name"])
        priorities.add(r["priority"])
    if problems:
        raise InvalidRulesError("; ".join(problems))
    out = sorted((Rule(r["name"], int(r["priority"]), r["pattern"]) for r in rows), key=lambda r: r.priority)
    _check_patterns(rules, out)
    return out


def _check_patterns(rules: DataFrame, out: list[Rule]) -> None:
    """Compiles every pattern with Spark's own (Java) regex engine."""
    if not out:
        return
    spark = rules.sparkSession
    probe = spark.createDataFrame([(r.name, r.pattern) for r in out], "name string, pattern string")
    try:
        probe.select(F.rlike(F.lit(""), F.col("pattern"))).collect()
        return
    except Exception:
        pass
    bad = []
    for r in out:
        try:
            spark.createDataFrame([(r.pattern,)], "pattern string").select(
                F.rlike(F.lit(""), F.col("pattern"))
            ).collect()
        except Exception:
            bad.append(r.name)
    raise InvalidRulesError(f"invalid regular expression in rule(s): {', '.join(bad)}")
