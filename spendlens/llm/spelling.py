"""Spelling variants of frequent words, found through permuterm rotations.

Every word gets an end mark and is written in all its rotations.  The rotation
that puts one letter last has everything else before it, so words that differ
only in that letter share the rest as a prefix, and the word that lacks the
letter has a rotation equal to that prefix.  One group of a prefix thus holds
words that are all one edit apart, at most one for each letter and one without.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import written

END = "$"
#: Different words that a task counts before it passes the counts on.
WORDS_AT_ONCE = 100_000
#: Latin letters with A-Z lower-cased; every other character parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def latin_words(text: str) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased, one byte a letter."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """How often every word of at least ``least_letters`` letters occurs in all texts: ``word`` and ``n``.

    Words seen fewer than ``least_count`` times are left out.  Null and empty
    texts have no words; repeated rows count each.
    """

    def counted(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array((w.decode("latin-1") for w in words), pa.string(), size=len(words)), pa.array(words.values(), pa.int64(), size=len(words))], ["word", "n"]
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                words.update([w for w in latin_words(text.as_py() or "") if len(w) >= least_letters])
                if len(words) >= WORDS_AT_ONCE:
                    yield counted(words)
                    words.clear()
        yield counted(words)

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Every word under each prefix at which it meets words one edit away.

    ``skips`` tells whether the word has a letter more than the prefix.  A letter
    within a run of equal ones can be left out at several places with one result;
    ``first`` marks one of them.
    """
    place = F.col("place")
    whole = F.concat(F.substr("word", place + 1), F.lit(END), F.substr("word", F.lit(1), place))
    left_out = F.concat(F.substr("word", place + 2), F.lit(END), F.substr("word", F.lit(1), place))
    repeated = (place > 0) & (F.substr("word", place, F.lit(1)) == F.substr("word", place + 1, F.lit(1)))
    kinds = F.array(
        F.struct(whole.alias("prefix"), F.lit(False).alias("skips"), F.lit(False).alias("first")),
        F.when(place < F.length("word"), F.struct(left_out.alias("prefix"), F.lit(True).alias("skips"), (~repeated).alias("first"))),
    )
    placed = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("place"))
    return placed.select("word", "n", F.inline(F.array_compact(kinds)))


def near_words(words: DataFrame) -> DataFrame:
    """For every word the number of words one edit away, and the most frequent of them.

    ``words`` has different words and their counts ``n``.  An edit inserts,
    deletes or replaces one character.  Returns ``word``, ``n``, ``n_near``,
    ``near`` and ``near_n`` (null without a near word; ties go to the word that
    sorts first by code point).
    """
    member = F.struct((-F.col("n")).alias("less"), "word", "n", "skips", "first")
    groups = _rotations(words).groupBy("prefix").agg(F.sort_array(F.collect_list(member)).alias("members"))
    groups = groups.where(F.size("members") > 1).select(
        "members",
        F.size(F.filter("members", lambda m: m["skips"])).alias("longer"),
        F.size(F.filter("members", lambda m: m["first"])).alias("longer_once"),
    )
    found = groups.select("*", F.explode("members").alias("one"))
    best, second = F.get("members", F.lit(0)), F.get("members", F.lit(1))
    near = F.when(best["word"] == F.col("one.word"), second).otherwise(best)
    # Those of the prefix's length meet the longer words once for each equal letter, but are near them once.
    links = F.when(~F.col("one.skips"), F.col("longer_once")).otherwise(
        F.col("longer") - 1 + F.when(F.col("one.first") & (F.size("members") > F.col("longer")), 1).otherwise(0)
    )
    pairs = found.select(
        F.col("one.word").alias("word"),
        F.col("one.n").alias("n"),
        links.cast("long").alias("links"),
        F.struct(near["less"].alias("less"), near["word"].alias("word")).alias("near"),
    )
    alone = words.select("word", "n", F.lit(0).cast("long").alias("links"), F.lit(None).cast(pairs.schema["near"].dataType).alias("near"))
    return (
        pairs.unionByName(alone)
        .groupBy("word")
        .agg(F.max("n").alias("n"), F.sum("links").alias("n_near"), F.min("near").alias("_near"))
        .select("word", "n", "n_near", F.col("_near.word").alias("near"), (-F.col("_near.less")).alias("near_n"))
    )


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Lead every word to the frequent word that it is a variant of.

    A word's ``form`` is its most frequent near word, if that is at least
    ``times`` as frequent, else null; ``root`` is where following forms ends (the
    word itself without a form).  Also returns ``n``, ``n_near`` and ``form_n``,
    the form's count.  An empty table gives no rows.
    """
    is_form = F.col("near_n") >= times * F.col("n")
    found = near_words(words).select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", "n_near", F.when(is_form, F.col("near_n")).alias("form_n")
    )
    found = written(found, "near-words")
    # Counts grow along a chain, so doubling the steps at each pass ends after a few of them.
    roots = written(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(
            roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots"
        )
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
