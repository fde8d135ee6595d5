"""Secrets in text, found through a trigram inverted index.

Every rule is a regular expression.  From it follows a Boolean query: which
three-character pieces a text must hold for the rule to match at all.  Postings
of these trigrams are intersected, and only the texts that are left are
searched with the rule itself.  Rules without such pieces scan all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import spans
from spendlens.llm.storage import written

#: Alternatives followed within one rule; beyond them a part counts as unknown.
ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds spans; of these, those whose ``value`` group is long enough are secrets."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]++", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}+"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}+"),
)


def _literals(tree: list) -> list[set[str] | None]:
    """The parts of a parsed pattern in order: all texts that a part can be, or None if unknown."""
    parts: list[set[str] | None] = []
    for op, value in tree:
        name = str(op)
        if name == "LITERAL":
            parts.append({chr(value).lower()})
        elif name == "SUBPATTERN":
            parts += _literals(value[3])
        elif name == "BRANCH":
            texts = [_joined(_literals(branch)) for branch in value[1]]
            parts.append(None if None in texts else set().union(*texts))
        elif name in ("MAX_REPEAT", "POSSESSIVE_REPEAT") and value[0] == 1 == value[1]:
            parts += _literals(value[2])
        elif name in ("MAX_REPEAT", "POSSESSIVE_REPEAT") and value[:2] == (0, 1):
            once = _joined(_literals(value[2]))
            parts.append(None if once is None else once | {""})
        else:
            parts.append(None)
    return parts


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    texts = {""}
    for part in parts:
        if part is None or len(part) * len(texts) > ALTERNATIVES:
            return None
        texts = {a + b for a, b in product(texts, part)}
    return texts


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """Alternatives of trigrams (in lower case), one of which every matching text holds in full.

    The empty set means that the pattern has no mandatory trigrams.
    """
    runs: list[list[set[str]]] = [[]]
    for part in _literals(list(re._parser.parse(pattern))):
        if part is None or _joined([*runs[-1], part]) is None:
            runs.append([])
        if part is not None:
            runs[-1].append(part)
    queries = []
    for run in runs:
        texts = _joined(run) or {""}
        if min(map(len, texts)) >= 3:
            queries.append(frozenset(frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts))
    return max(queries, key=lambda q: min(map(len, q)), default=frozenset())


def build_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Store the postings of ``trigrams``: the ``text_key`` of every different text that holds each."""
    lowered = texts.select("text_key", F.lower("body").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams])) if trigrams else F.array().cast("array<string>")
    return written(lowered.select(F.explode(held).alias("trigram"), "text_key").distinct(), "trigram-postings")


def candidates(index: DataFrame, queries: dict[str, frozenset[frozenset[str]]]) -> DataFrame:
    """Intersect postings: per ``text_key`` the names of the ``rules`` whose query it meets."""
    spark = index.sparkSession
    rows = [(name, number, len(part), t) for name, query in queries.items() for number, part in enumerate(sorted(map(sorted, query))) for t in part]
    asked = spark.createDataFrame(rows, "rule string, part int, needed int, trigram string")
    met = index.join(F.broadcast(asked), "trigram").groupBy("text_key", "rule", "part", "needed").count().where("count = needed")
    return written(met.groupBy("text_key").agg(F.collect_set("rule").alias("rules")), "candidates")


def _verified(rule: Rule, body: Column, due: Column) -> Column:
    return F.when(due, spans.all_matches(body, rule.pattern)).otherwise(F.array())


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add to every document a column of spans (``start``, ``end``, ``found``) for each rule.

    Null texts count as empty.  Equal texts share their postings.  ``body`` is
    the text with null as empty.  Existing columns named like a new one are
    replaced, and those named ``text_key`` or ``rules`` are left out.
    """
    queries = {r.name: q for r in rules if (q := trigram_query(r.pattern))}
    docs = docs.drop(*{"text_key", "rules"} - {text_col})
    keyed = docs.withColumn("body", F.coalesce(F.col(text_col), F.lit(""))).withColumn("text_key", F.xxhash64("body"))
    index = build_index(keyed, sorted({t for q in queries.values() for part in q for t in part}))
    found = keyed.join(candidates(index, queries), "text_key", "left")
    due = {r.name: F.coalesce(F.array_contains("rules", r.name), F.lit(False)) if r.name in queries else F.lit(True) for r in rules}
    found = found.withColumns({r.name: _verified(r, F.col("body"), due[r.name]) for r in rules})
    found = found.withColumns({r.name: spans.places(F.col("body"), r.pattern, F.col(r.name)) for r in rules})
    long_enough = lambda rule: lambda s: F.length(F.regexp_extract(s["found"], rule.pattern, rule.group)) >= rule.least
    return found.withColumns({r.name: F.filter(r.name, long_enough(r)) for r in rules}).drop("text_key", "rules")
