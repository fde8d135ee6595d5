"""Benchmark decontamination over a stored positional inverted index.

The training text is indexed once: documents are dealt into shards, each shard
numbers its words from one end to the other, and every term keeps the numbers
at which it stands.  A test passage is then found without reading any text
again: the list of its rarest term gives the candidates, and the lists of its
other terms, moved by their distance within the passage, are intersected with
it from the rarest to the most frequent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.storage import written

#: Words after which a shard is closed; a document never spans two shards.
SHARD_WORDS = 2_000_000
#: Test words matched against one shard at a time.
BLOCK_WORDS = 1_000_000
#: Numbers left free between two documents of a shard.
GAP = 1
#: The term under which a shard lists where its documents begin.
DOCUMENTS = b""

_SEPARATED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """ASCII letters (in lower case), digits and all other characters beyond ASCII form words."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SEPARATED).split()


class _Shard:
    """Postings of the documents read so far; ``batch`` sorts them by term."""

    def __init__(self) -> None:
        self.terms: dict[bytes, int] = {}
        self.ids: list[np.ndarray] = []
        self.keys: list = []
        self.counts: list[int] = []
        self.end = 0

    def add(self, key: object, text: str | None) -> None:
        terms = self.terms
        found = np.fromiter((terms.setdefault(w, len(terms)) for w in words(text)), np.int32)
        self.ids.append(found)
        self.keys.append(key)
        self.counts.append(len(found))
        self.end += len(found) + GAP

    def batch(self, number: int, key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        counts = np.array(self.counts, np.int64)
        starts = np.cumsum(counts + GAP) - counts - GAP
        ids = np.concatenate(self.ids)
        places = np.arange(len(ids)) + np.repeat(np.arange(len(counts)) * GAP, counts)
        order = np.argsort(ids, kind="stable")
        bounds = np.append(0, np.cumsum(np.bincount(ids, minlength=len(self.terms))))
        places, empty = places[order].astype(np.int32), pa.array([], key_type)
        yield _rows(number, [DOCUMENTS], np.array([0, len(starts)]), starts.astype(np.int32), np.array([0, len(starts)]), pa.array(self.keys, key_type), counts)
        names = list(self.terms)
        for at in range(0, len(names), 50_000):
            cut = bounds[at : at + 50_001]
            yield _rows(number, names[at : at + 50_000], cut - cut[0], places[cut[0] : cut[-1]], np.zeros(len(cut), np.int64), empty, np.empty(0, np.int64))


def _rows(number: int, terms: list[bytes], bounds: np.ndarray, places: np.ndarray, own: np.ndarray, keys: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
    columns = [
        pa.array(np.full(len(terms), number, np.int64)),
        pa.array(terms, pa.binary()),
        pa.array(np.diff(bounds).astype(np.int64)),
        lists(bounds, pa.array(places)),
        lists(own, keys),
        lists(own, pa.array(counts)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["shard", "term", "n", "places", "ids", "words"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """Store the positional postings of every whole text and return the stored index.

    One row per shard and term: ``places`` are the term's word numbers in the
    shard, ``n`` their count.  The row of the empty term lists the shard's
    documents: where each begins, its id and its number of words.  A null text
    has no words.  Null and repeated ids are kept, one entry per input row.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard, kind = TaskContext.get().partitionId() << 32, _Shard(), None
        for batch in batches:
            kind = batch.column(0).type
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                shard.add(key.as_py(), text.as_py())
                if shard.end >= shard_words:
                    yield from shard.batch(number, kind)
                    number, shard = number + 1, _Shard()
        if shard.keys:
            yield from shard.batch(number, kind)

    kind = docs.schema[id_col].dataType.simpleString()
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"shard long, term binary, n long, places array<int>, ids array<{kind}>, words array<long>"
    return written(picked.mapInArrow(run, schema), "postings")


def indexed_documents(index: DataFrame) -> DataFrame:
    """One row per indexed document: ``shard``, ``place`` (where it begins), ``id`` and ``n_words``."""
    rows = index.where(F.col("term") == F.lit(bytearray(DOCUMENTS)))
    each = F.explode(F.arrays_zip("places", "ids", "words")).alias("d")
    return rows.select("shard", each).select("shard", F.col("d.places").alias("place"), F.col("d.ids").alias("id"), F.col("d.words").alias("n_words"))


def _meets(candidates: np.ndarray, places: np.ndarray) -> np.ndarray:
    at = np.searchsorted(places, candidates)
    return (at < len(places)) & (places[np.minimum(at, len(places) - 1)] == candidates)


def phrase_places(terms: list[bytes], lists: dict[bytes, np.ndarray]) -> np.ndarray:
    """Where ``terms`` stand in a row: lists intersected from the rarest term on."""
    if any(t not in lists for t in terms):
        return np.empty(0, np.int64)
    order = sorted(range(len(terms)), key=lambda i: len(lists[terms[i]]))
    found = lists[terms[order[0]]].astype(np.int64) - order[0]
    for i in order[1:]:
        if not len(found):
            break
        found = found[_meets(found + i, lists[terms[i]])]
    return found


def proximity_places(terms: list[bytes], lists: dict[bytes, np.ndarray], starts: np.ndarray, within: int) -> np.ndarray:
    """Where the first of ``terms`` has all others within ``within`` words, in the same document."""
    if not terms or any(t not in lists for t in terms):
        return np.empty(0, np.int64)
    found = lists[terms[0]].astype(np.int64)
    limits = np.append(starts.astype(np.int64), np.iinfo(np.int64).max)
    for term in terms[1:]:
        of, places = np.searchsorted(starts, found, "right"), lists[term]
        low, high = np.maximum(found - within, limits[of - 1]), np.minimum(found + within, limits[of] - 1)
        found = found[np.searchsorted(places, high, "right") > np.searchsorted(places, low)]
    return found


def _matches(items: Iterable[tuple[object, list[bytes], list[bytes]]], lists: dict[bytes, np.ndarray], starts: np.ndarray, window: int, within: int) -> Iterator[tuple]:
    """(item, kind, document's place, first word, word after the last) of every match in one shard."""
    of = lambda places: np.searchsorted(starts, places, "right") - 1
    for item, terms, rare in items:
        size = min(window, len(terms))
        hits = [phrase_places(terms[i : i + size], lists) for i in range(len(terms) - size + 1)]
        hits = np.unique(np.concatenate(hits))
        if len(hits):
            docs = of(hits)
            new = np.append(True, (hits[1:] > hits[:-1] + size) | (docs[1:] != docs[:-1]))
            last = np.append(hits[:-1][new[1:]], hits[-1]) + size
            for doc, first, end in zip(docs[new], hits[new], last, strict=True):
                yield item, "phrase", int(starts[doc]), int(first - starts[doc]), int(end - starts[doc])
        near = proximity_places(rare, lists, starts, within)
        docs, first = np.unique(of(near), return_index=True)
        for doc, place in zip(docs, near[first], strict=True):
            yield item, "proximity", int(starts[doc]), int(place - starts[doc]), int(place - starts[doc]) + 1


def find_passages(
    index: DataFrame,
    tests: DataFrame,
    item_col: str = "item_id",
    text_col: str = "text",
    window: int = 13,
    rarest: int = 0,
    within: int = 26,
) -> DataFrame:
    """Find every test passage in the indexed text.

    An exact match is any run of ``window`` words of a test item (all its words
    if it has fewer); overlapping and adjoining runs are joined into one row.
    With ``rarest`` above 0, documents in which the item's ``rarest`` rarest
    terms all stand within ``within`` words of the rarest one are returned too,
    in any order.  Terms are ranked by their count in the whole index (then by
    their bytes); those that it lacks do not count, and an item with fewer
    others has no such match.
    Returns ``shard``, ``place`` (the document, as in ``indexed_documents``),
    ``item_id``, ``kind`` (phrase or proximity) and the words ``first`` to
    ``end`` (exclusive) of the document.  Items without words match nothing.
    """

    def split(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [words(t) for t in batch["text"]]
            found = batch[["item_id"]].assign(terms=terms)
            yield found[[len(t) > 0 for t in terms]]

    kind = tests.schema[item_col].dataType.simpleString()
    picked = tests.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text"))
    items = written(picked.mapInPandas(split, f"item_id {kind}, terms array<binary>").distinct(), "test-items")
    total = items.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS) or 1
    items = items.withColumn("block", F.pmod(F.xxhash64("terms"), F.lit(blocks)))

    terms = items.select("block", F.explode("terms").alias("term")).distinct()
    wanted = written(index.join(terms, "term").select("shard", "block", "term", "n", "places"), "test-postings")
    begins = index.where(F.col("term") == F.lit(bytearray(DOCUMENTS))).select(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "term", "n", "places"
    )

    # A run can only stand in the shards that hold its rarest term.
    frequency = wanted.groupBy("block", "term").agg(F.sum("n").alias("total"))
    ranked = F.sort_array(F.collect_list(F.struct("at", F.coalesce("total", F.lit(0)).alias("total"), "term")))
    by_place = F.transform(F.col("ranked"), lambda x: F.struct(x["total"], x["term"]))
    rarest_of_runs = F.expr(
        f"transform(sequence(0, greatest(size(terms) - {window}, 0)), i -> array_min(slice(by_place, i + 1, {window})).term)"
    )
    anchors = (
        items.select("item_id", "block", "terms", F.posexplode("terms").alias("at", "term"))
        .join(frequency, ["block", "term"], "left")
        .groupBy("item_id", "block", "terms")
        .agg(ranked.alias("ranked"))
        .withColumn("by_place", by_place)
        .withColumn("rare", F.transform(F.slice(F.array_sort(F.array_distinct(F.filter("by_place", lambda x: x["total"] > 0))), 1, rarest), lambda x: x["term"]))
        .withColumn("rare", F.when(F.size("rare") == rarest, F.col("rare")).otherwise(F.array().cast("array<binary>")))
        .select("item_id", "block", "terms", "rare", F.explode(F.array_union(rarest_of_runs, F.slice("rare", 1, 1))).alias("term"))
    )
    sought = written(
        anchors.join(wanted.select("shard", "block", "term"), ["block", "term"]).select("shard", "block", "item_id", "terms", "rare").distinct(),
        "test-shards",
    )

    def search(postings: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        lists = dict(zip(postings["term"], postings["places"], strict=True))
        found = []
        if len(asked):
            starts = lists.pop(DOCUMENTS)
            texts = ((i, list(t), list(r)) for i, t, r in zip(asked["item_id"], asked["terms"], asked["rare"], strict=True))
            found = [(postings["shard"].iloc[0], *m) for m in _matches(texts, lists, starts, window, within)]
        return pd.DataFrame(found, columns=["shard", "item_id", "kind", "place", "first", "end"])

    return (
        wanted.unionByName(begins)
        .join(sought.select("shard", "block").distinct(), ["shard", "block"], "left_semi")
        .groupBy("shard", "block")
        .cogroup(sought.groupBy("shard", "block"))
        .applyInPandas(search, f"shard long, item_id {kind}, kind string, place int, first long, end long")
    )


def contamination(
    docs: DataFrame,
    tests: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 13,
    rarest: int = 0,
    within: int = 26,
) -> DataFrame:
    """How much of every document consists of test passages.

    Returns one row per document: ``id_col``, ``n_words``, ``n_hit`` (words
    inside an exact match), ``items`` (ids of the matched test items as sorted
    strings), ``contaminated``, true if at least a twentieth of its words are
    hit, and ``near_items``: items that match by proximity (see
    ``find_passages``), for a reader to judge; they never count as hits.
    Documents and tests that are null or empty have no words.
    """
    index = build_index(docs, id_col, text_col)
    found = written(find_passages(index, tests, window=window, rarest=rarest, within=within), "passages")
    exact = F.col("kind") == "phrase"
    reached = Window.partitionBy("shard", "place").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest("first", F.coalesce(F.max(F.when(exact, F.col("end"))).over(reached), F.lit(0)))
    item = F.col("item_id").cast("string")
    hits = (
        found.withColumn("new", F.when(exact, F.greatest(F.lit(0), F.col("end") - before)).otherwise(0))
        .groupBy("shard", "place")
        .agg(
            F.sum("new").alias("n_hit"),
            F.sort_array(F.collect_set(F.when(exact, item))).alias("items"),
            F.sort_array(F.collect_set(F.when(~exact, item))).alias("near_items"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    listed = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return indexed_documents(index).join(hits, ["shard", "place"], "left").select(
        F.col("id").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        listed("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        listed("near_items"),
    )


def drop_contaminated(docs: DataFrame, tests: DataFrame, window: int = 13) -> DataFrame:
    """Leave out the documents of which test passages make up a twentieth or more."""
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    judged = contamination(keyed, tests, id_col="__key", window=window)
    dropped = written(judged.where("contaminated").select("__key").distinct(), "contaminated")
    return keyed.join(dropped, "__key", "left_anti").select(*docs.columns)
