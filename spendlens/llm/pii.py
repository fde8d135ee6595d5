"""Sanitisation of personal data by what terms disclose about it.

Addresses, numbers and the like are found by their form.  Each such value is a
protected entity.  Words that keep appearing in the same texts as an entity may
reveal it even where the value itself is gone: the corpus
tells how much.  A term's pointwise mutual information with an entity, as a
part of the information that the entity carries, is its disclosure; terms above
a threshold are generalised, and those that reveal an entity in full are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import spans
from spendlens.llm.components import component_roots
from spendlens.llm.storage import written

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Pattern of each kind, and a sign without which a text holds none.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
_WORD_END = r"[^\p{L}\p{N}]+"
#: Word pairs that stand for a text when copies are looked for.
SKETCH = 16


def _genuine_span(kind: str) -> Callable[[Column], Column]:
    return lambda span: _genuine(kind, span["found"])


def _genuine(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def with_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a column of spans for each kind (email, ip, card, phone) and ``body``, the text with null as empty."""
    docs = docs.withColumn("body", F.coalesce(F.col(text_col), F.lit("")))
    signs = {k: F.contains("body", F.lit(sign)) if sign else F.lit(True) for k, (_, sign) in KINDS.items()}
    docs = docs.withColumns({k: F.when(signs[k], spans.all_matches(F.col("body"), p)).otherwise(F.array()) for k, (p, _) in KINDS.items()})
    docs = docs.withColumns({k: spans.places(F.col("body"), p, F.col(k)) for k, (p, _) in KINDS.items()})
    return docs.withColumns({k: F.filter(k, _genuine_span(k)) for k in KINDS})


def copy_groups(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The group of copies, edited or not, that each distinct text belongs to.

    Returns ``text_key`` (hash of the text), ``rows`` that have this text and
    ``copies``, the smallest key of the group.  A text's smallest hashes of word pairs are its sketch.  Texts
    that share two neighbouring values are compared, and are copies if half
    of their sketches agree.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.xxhash64(body).alias("text_key"), F.split(F.lower(body), _WORD_END).alias("words"))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.xxhash64(a, b))
    sketches = words.select("text_key", F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH).alias("sketch"))
    sketches = written(sketches.groupBy("text_key").agg(F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("rows")), "sketches")
    marks = F.zip_with(F.slice("sketch", 1, 6), F.slice("sketch", 2, 6), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    marked = sketches.select("text_key", "sketch", F.explode(marks).alias("mark")).where("mark is not null")
    first = marked.groupBy("mark").agg(F.min(F.struct("text_key", "sketch")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    alike = 2 * F.size(F.array_intersect("sketch", "first.sketch")) >= F.greatest(F.size("sketch"), F.size("first.sketch"))
    links = marked.join(first, "mark").where((F.col("text_key") != F.col("first.text_key")) & alike)
    links = links.select(F.greatest("text_key", "first.text_key").alias("node"), F.least("text_key", "first.text_key").alias("low"))
    roots = component_roots(links).withColumnRenamed("node", "text_key")
    return written(sketches.join(roots, "text_key", "left").select("text_key", "rows", F.coalesce("low", "text_key").alias("copies")), "copies")


def disclosing_terms(docs: DataFrame, text_col: str = "text", least_contexts: int = 3, generalise_at: float = 0.9, remove_at: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Terms that reveal protected entities, and the texts that hold them.

    A term must stand anywhere in the same text as the entity, in at least
    ``least_contexts`` texts that are not copies of each other.  All
    frequencies count a group of copies once and cover the whole corpus.
    Returns the terms (``entity``, ``term``, ``disclosure``) and, per
    ``text_key`` (hash of a text), the lists ``generalised`` and ``removed`` of
    terms in it.
    """
    docs = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    groups = copy_groups(docs)
    total = max(groups.where("text_key = copies").count(), 1)
    terms_of = lambda text: F.explode(F.filter(F.array_distinct(F.split(F.lower(text), _WORD_END)), lambda t: t != "")).alias("term")

    entity = F.explode(F.concat(*[spans.labelled(k, F.lit(k)) for k in KINDS]))
    near = with_personal_data(docs).select("text_key", entity.alias("e")).select("text_key", F.concat_ws(":", "e.label", F.lower("e.found")).alias("entity"))
    near = written(near.distinct().join(groups, "text_key"), "entities")
    own = near.groupBy("entity").agg(F.count_distinct("copies").alias("entity_n")).where(F.col("entity_n") >= least_contexts)
    near = written(near.join(own, "entity"), "repeated-entities")
    # The values themselves are no terms.
    beside = with_personal_data(docs.join(near.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"]))
    beside = beside.select("text_key", terms_of(_redacted(dict.fromkeys(KINDS, " "))))
    together = (
        beside.join(near, "text_key")
        .groupBy("entity", "entity_n", "term")
        .agg(F.count_distinct("copies").alias("together"))
        .where(F.col("together") >= least_contexts)
    )
    together = written(together, "co-occurring-terms")

    share = lambda column: F.col(column) / F.lit(total)
    information = -F.log2(share("entity_n"))
    shared = F.log2(share("together") / (share("entity_n") * share("term_n")))
    disclosure = F.when(information > 0, shared / information).otherwise(0.0)
    # One text of each group gives the least frequency of a term, which already rules out common words.
    words = docs.select("text_key", terms_of("text"))
    least = (
        words.join(together.select("term").distinct(), "term", "left_semi")
        .join(groups.where("text_key = copies"), "text_key")
        .groupBy("term")
        .agg(F.greatest(F.round(F.sum(1 / F.col("rows"))), F.lit(1.0)).alias("term_n"))
    )
    possible = together.join(least, "term", "left").withColumn("term_n", F.greatest("term_n", "together"))
    possible = written(possible.where(disclosure >= generalise_at).drop("term_n"), "possible-terms")
    holding = written(words.join(possible.select("term").distinct(), "term").distinct().join(groups, "text_key"), "texts-with-terms")
    frequency = holding.groupBy("term").agg(F.count_distinct("copies").alias("term_n"))
    terms = possible.join(frequency, "term").withColumn("disclosure", disclosure).where(F.col("disclosure") >= generalise_at).select("entity", "term", "disclosure")
    strongest = terms.groupBy("term").agg(F.max("disclosure").alias("disclosure"))
    texts = holding.join(strongest, "term").groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.when(F.col("disclosure") < remove_at, F.col("term")))).alias("generalised"),
        F.sort_array(F.collect_list(F.when(F.col("disclosure") >= remove_at, F.col("term")))).alias("removed"),
    )
    return terms, written(texts, "disclosing-texts")


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add to every document the spans of personal data and of terms that reveal it.

    New columns: ``email``, ``ip``, ``card``, ``phone``, ``generalised`` and
    ``removed``, each a list of ``start``, ``end`` and ``found``, and ``body``,
    the text with null as empty.  They replace existing columns of these names.
    """
    _, texts = disclosing_terms(docs, text_col)
    docs = docs.drop(*{"generalised", "removed", "text_key", "pattern"} - {text_col})
    found = with_personal_data(docs, text_col).withColumn("text_key", F.xxhash64("body"))
    found = found.join(texts, "text_key", "left").drop("text_key")
    for kind in ("generalised", "removed"):
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(kind, "|"), F.lit(r")(?![\p{L}\p{N}])"))
        found = found.withColumn("pattern", F.when(F.size(kind) > 0, pattern))
        found = found.withColumn(kind, spans.all_matches(F.col("body"), F.col("pattern")))
        found = found.withColumn(kind, spans.places(F.col("body"), F.col("pattern"), F.col(kind))).drop("pattern")
    return found


def _redacted(labels: dict[str, str]) -> Column:
    """The body with every span replaced by its label; of overlapping spans the first counts.

    Blocks of spans are handled on the part of the text that they cover, so that
    a long text is not cut from its start for each span.
    """
    found = F.array_sort(F.concat(*[spans.labelled(k, F.lit(v)) for k, v in labels.items()]))
    start = lambda at: F.struct(at.alias("at"), F.array().cast("array<string>").alias("parts"))

    def redact(so_far: Column, block: Column) -> Column:
        base = so_far["at"]
        end = F.greatest(base, F.coalesce(F.array_max(F.transform(block, lambda s: s["end"])), base))
        covered = F.substr(F.col("body"), (base + 1).cast("int"), (end - base).cast("int"))

        def replace(text: Column) -> Column:
            def add(state: Column, span: Column) -> Column:
                kept = F.substr(text, (state["at"] - base + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
                label = F.when(span["start"] >= state["at"], span["label"]).otherwise("")
                return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(kept, label)).alias("parts"))

            return F.array_join(F.aggregate(block, start(base), add)["parts"], "")

        # A list of one binds the covered text, which is then cut once.
        replaced = F.transform(F.array(covered), replace)
        return F.struct(end.alias("at"), F.concat(so_far["parts"], replaced).alias("parts"))

    finish = lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(F.col("body"), (state["at"] + 1).cast("int")))
    return F.aggregate(spans.in_blocks(found), start(F.lit(0).cast("long")), redact, finish)


def sanitise(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind, and generalise or remove the terms that reveal it.

    ``n_chars`` follows the new text; other columns, and texts without
    findings (null included), are unchanged.
    """
    labels = {"email": "[email]", "ip": "[ip]", "card": "[card]", "phone": "[phone]", "generalised": "[term]", "removed": ""}
    columns = [F.col(f"doc.{c}").alias(c) for c in docs.columns]
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    changed = F.when(sum(F.size(k) for k in labels) > 0, _redacted(labels)).otherwise(F.col("doc.text"))
    clean = found.withColumn("clean", changed)
    named = {"text": F.col("clean"), "n_chars": F.when(F.col("clean").isNull(), F.col("doc.n_chars")).otherwise(F.length("clean")).cast("long")} if "n_chars" in docs.columns else {"text": F.col("clean")}
    return clean.select(*[named[c].alias(c) if c in named else column for c, column in zip(docs.columns, columns, strict=True)])
