"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint is eight positional bytes.  Fingerprints that differ in at
most ``max_bits`` bits share at least ``8 - max_bits`` of them.  An inverted
index lists the fingerprints under combinations of positional bytes, chosen so
that every pair with enough shared bytes meets in some list.  Within a list,
shared bytes are tallied for each pair, pairs below the guaranteed minimum are
discarded, and the rest are verified by counting differing bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import component_roots
from spendlens.llm.storage import written

SEED = 42
#: Most fingerprints compared at once; longer lists are compared block by block.
BLOCK = 4096
_CHUNK = 1 << 16
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a whole text; 0 if it has no words.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text of fewer than ``shingle_words`` words is one shingle.
    """
    words = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(words))
    n = max(1, len(starts) - shingle_words + 1)
    starts, ends = starts[:n], ends[-n:]
    counts = np.zeros(2048, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _CHUNK):
        spans = zip(starts[at : at + _CHUNK].tolist(), ends[at : at + _CHUNK].tolist(), strict=True)
        hashes = np.array([digest(words[s:e], SEED) for s, e in spans], dtype="<u8")
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    votes = (counts.reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document with ``id_col``, ``fingerprint`` (long) and ``text_key``, a hash of the text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64)), batch.column(1)], ["id", "fingerprint", "text_key"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    picked = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return picked.mapInArrow(run, f"id {kind}, fingerprint long, text_key long")


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Combinations of byte positions under which the index lists fingerprints.

    Up to three differing bytes always lie within one of the fourteen position
    quadruples whose numbers cancel out under XOR, and the complement of such
    a quadruple is another one, so agreeing bytes fill one of them.  Beyond
    three bits every set of ``8 - max_bits`` positions is needed.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be between 0 and 7")
    if max_bits <= 3:
        return [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
    return list(combinations(range(8), 8 - max_bits))


def _posting(number: int, positions: tuple[int, ...]) -> Column:
    mask = sum(0xFF << (8 * p) for p in positions)
    signed = mask - (1 << 64) if mask >> 63 else mask
    return F.struct(F.lit(number).alias("combination"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bytes"))


def _near(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    differing = others ^ one
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    close = shared >= 8 - max_bits
    close[close] = np.bitwise_count(differing[close]) <= max_bits
    return close


def spanning_links(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what the close pairs of one or two blocks connect.

    With ``right``, only pairs across the two blocks count.  Every fingerprint
    leaves the search once it is reached, so a dense group costs little more
    than one comparison each and yields one link each, not all its pairs.
    """
    rest = [left] if right is None else [left, right]
    links = []
    while rest[0].size and rest[-1].size:
        start, rest[0] = rest[0][0], rest[0][1:]
        queue = [(start, 0)]
        while queue:
            node, side = queue.pop()
            other = 0 if right is None else 1 - side
            close = _near(node, rest[other], max_bits)
            if close.any():
                links += [(int(node.view(np.int64)), int(x)) for x in rest[other][close].view(np.int64)]
                queue += [(x, other) for x in rest[other][close]]
                rest[other] = rest[other][~close]
    return links


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Links (``node`` above ``low``) that connect all fingerprints within ``max_bits`` of each other."""
    postings = distinct.select(
        "fingerprint", F.explode(F.array(*[_posting(i, p) for i, p in enumerate(index_positions(max_bits))])).alias("posting")
    )
    lengths = postings.groupBy("posting").count().where("count > 1")
    blocks = written(
        postings.join(lengths, "posting")
        .withColumn("blocks", F.ceil(F.col("count") / block))
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .groupBy("posting", "blocks", "block")
        .agg(F.collect_list("fingerprint").alias("left")),
        "postings",
    )
    long_lists = blocks.where("blocks > 1")
    across = (
        long_lists.alias("a")
        .join(long_lists.alias("b"), F.expr("a.posting = b.posting and a.block < b.block"))
        .select(F.col("a.left").alias("left"), F.col("b.left").alias("right"))
    )
    within = blocks.select("left", F.lit(None).cast("array<long>").alias("right"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple[int, int]] = set()
            for left, right in zip(batch.column(0), batch.column(1), strict=True):
                one = np.asarray(left.values).view(np.uint64)
                two = np.asarray(right.values).view(np.uint64) if right.is_valid else None
                found.update((max(x), min(x)) for x in spanning_links(one, two, max_bits))
            pairs = np.array(sorted(found), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["node", "low"])

    return within.unionByName(across).mapInArrow(run, "node long, low long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id_col``, ``fingerprint`` (long),
    ``text_key`` (hash of the text), ``component_key`` (the group's smallest
    fingerprint) and ``component_id``, the smallest id of the group.  Null and empty texts have fingerprint 0 and are linked like
    any other; rows with a null id take part, and a group of only such rows
    has a null ``component_id``.  Other input columns are ignored.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct, max_bits))
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("low", "fingerprint").alias("root")
    )
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = written(members.join(groups, "root"), "components").drop("first_id")
    return prints.join(labelled, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "text_key", F.col("root").alias("component_key"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest ``doc_id``.

    Rows that repeat both id and text of that document are reduced to one; a
    null id is kept only where the whole group has none.  Columns are unchanged.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, max_bits=max_bits)
    identity = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("__kept_id"), F.col("text_key").alias("__kept_key"))
    kept = written(groups.groupBy("component_key").agg(F.min(identity).alias("kept")).select("kept.*"), "kept")
    same = F.col("__id").eqNullSafe(F.col("__kept_id")) & (F.col("__key") == F.col("__kept_key"))
    return (
        docs.withColumns({"__id": F.col("doc_id"), "__key": F.xxhash64("text")})
        .join(kept, same, "left_semi")
        .dropDuplicates(["__id", "__key"])
        .drop("__id", "__key")
    )
