"""Places of pattern matches in texts, found with Spark's own functions.

Places count code points from 0 and ends are exclusive.  Patterns are written
so that a scan never returns to text it has passed: a run is entered only at
its start or where the last match ended (``\\\\G``), and is never given back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,end:bigint,found:string>>"
#: Items of a list that are handled together.
BLOCK = 512


def places(text: Column, pattern: Column | str, matches: Column) -> Column:
    """Start, end and text of every match, in order; ``matches`` are the matched texts.

    The text between two matches gives their distance, so the places follow from
    adding lengths.  Lists are built in blocks, since each addition copies the
    list: the work then grows with the number of matches, not with its square.
    """
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    pairs = F.zip_with(between, matches, lambda gap, found: F.struct(F.length(gap).alias("gap"), found.alias("found")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))
    blocks_start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))

    def add(so_far: Column, pair: Column) -> Column:
        first = so_far["at"] + pair["gap"]
        end = first + F.length(pair["found"])
        span = F.struct(first.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(so_far["spans"], span).alias("spans"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["spans"], lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["found"].alias("found")))

    def join(so_far: Column, block: Column) -> Column:
        return F.struct((so_far["at"] + block["at"]).alias("at"), F.array_append(so_far["blocks"], moved(block, so_far["at"])).alias("blocks"))

    placed = F.aggregate(F.transform(in_blocks(pairs), lambda part: F.aggregate(part, start, add)), blocks_start, join)
    return F.when(F.size(matches) > 0, F.flatten(placed["blocks"])).otherwise(F.array().cast(SPANS))


def in_blocks(items: Column) -> Column:
    """A list cut into lists of at most ``BLOCK`` items."""
    # The list is bound once, so that it is not worked out anew for every block.
    cut = lambda whole: F.transform(F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK)), lambda first: F.slice(whole, first, F.lit(BLOCK)))
    return F.flatten(F.transform(F.array(items), lambda whole: F.when(F.size(whole) > 0, cut(whole)).otherwise(F.array(whole))))


def all_matches(text: Column, pattern: Column | str) -> Column:
    """The texts of all matches; an empty list for a null pattern."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.coalesce(F.regexp_extract_all(text, pattern, F.lit(0)), F.array().cast("array<string>"))


def labelled(column: str, label: Column) -> Column:
    """The spans of a column with a ``label``, ordered by start, then end, then label when sorted."""
    return F.transform(column, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), label.alias("label"), s["found"].alias("found")))


def by_kind(kinds: list[str]) -> Column:
    """``kind:start:end`` of every span, comma-joined: by kind in the given order, then by place."""
    return _joined(F.concat(*[labelled(k, F.lit(k)) for k in kinds]))


def by_place(kinds: list[str]) -> Column:
    """``kind:start:end`` of every span, comma-joined: by start, then by kind in the given order."""
    ranked = lambda number: lambda s: F.struct(s["start"].alias("first"), F.lit(number).alias("number"), s.alias("span"))
    each = [F.transform(labelled(k, F.lit(k)), ranked(n)) for n, k in enumerate(kinds)]
    return _joined(F.transform(F.array_sort(F.concat(*each)), lambda s: s["span"]))


def _joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["label"], s["start"], s["end"])), ",")
