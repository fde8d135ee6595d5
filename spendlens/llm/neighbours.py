"""Approximate nearest neighbours by cross-polytope hashing.

Each table rotates the vectors pseudo-randomly (three rounds of random signs
and a fast Hadamard transform) and assigns them to the nearest signed axis.
A query visits, in every table, the axes nearest to it; all vectors found there
are compared with it exactly.  How many tables and axes that takes is measured:
some queries are first compared with every vector, which shows how far from
them their true neighbours lie.

A long vector can have a large inner product at a wide angle.  Vectors are
therefore hashed in ranges of length, each a factor of two wide, and every query
searches all ranges.  Queries that still find too few are compared with all vectors.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.storage import written

#: Most tables that are tried.
TABLES = 16
#: Queries whose true neighbours are looked up to choose tables and axes.
SAMPLE = 256
#: Storing and sending a vector takes as long as so many comparisons.
COPY = 500
#: Bucket of the vectors that every query is compared with, and the least number of its blocks.
COMMON = -1
COMMON_BLOCKS = 32
#: Most vectors and queries compared in one group; larger buckets are split.
BLOCK = 16_384
QUERY_BLOCK = 4_096


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Hadamard transform of every row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        halves = x.reshape(rows, width // (2 * step), 2, step)
        x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(rows, width)
        step *= 2
    return x / math.sqrt(width)


def axis_scores(x: np.ndarray, tables: int, seed: int) -> Iterator[np.ndarray]:
    """For each table, every row's closeness to all signed axes (+ axes first, then - axes)."""
    draw = np.random.default_rng(seed)
    for _ in range(tables):
        turned = x
        for signs in draw.choice([-1.0, 1.0], (3, x.shape[1])):
            turned = hadamard(turned * signs)
        yield np.concatenate([turned, -turned], axis=1)


def neighbour_ranks(queries: np.ndarray, neighbours: np.ndarray, of_query: np.ndarray, tables: int, seed: int) -> np.ndarray:
    """For every neighbour and table, how many axes its query visits before the neighbour's own."""
    ranks = []
    for near, own in zip(axis_scores(queries, tables, seed), axis_scores(neighbours, tables, seed), strict=True):
        scores = near[of_query]
        ranks.append((scores > np.take_along_axis(scores, own.argmax(axis=1)[:, None], axis=1)).sum(axis=1))
    return np.stack(ranks, axis=1)


def cheapest_plan(ranks: np.ndarray, of_query: np.ndarray, axes: int, rows: int, queries: int, ranges: int, least_recall: float) -> tuple[int, int]:
    """Tables, and axes visited in each, that find the neighbours with the least work.

    The recall over the sampled queries must exceed ``least_recall`` by two standard errors.
    """
    best = (math.inf, 1, axes)  # visiting every axis of one table misses nothing
    of_each = np.bincount(of_query)
    asked = of_each > 0

    def suffices(reached: np.ndarray, probes: int) -> bool:
        recall = np.bincount(of_query, reached < probes)[asked] / of_each[asked]
        return recall.mean() - 2 * recall.std() / math.sqrt(len(recall)) >= least_recall

    for tables in range(1, ranks.shape[1] + 1 if len(ranks) else 1):
        reached = ranks[:, :tables].min(axis=1)
        probes = 1 + bisect.bisect_left(range(1, axes), True, key=lambda n: suffices(reached, n))
        best = min(best, (tables * (rows * queries * probes // axes + COPY * (rows + ranges * queries * probes)), tables, probes))
    return best[1:]


def best_of_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, nearest: int) -> list[tuple]:
    """Per query the ``nearest`` rows of a block by exact inner product, ties to the smaller id."""
    found = []
    for at in range(0, len(queries), 256):
        rough = queries[at : at + 256] @ vectors.T
        for query_id, query, scores in zip(query_ids[at : at + 256], queries[at : at + 256], rough, strict=True):
            scores[ids == query_id] = -np.inf
            if len(ids) > nearest:
                least = np.partition(scores, len(scores) - nearest)[len(scores) - nearest]
                close = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) & (scores > -np.inf))
            else:
                close = np.flatnonzero(scores > -np.inf)
            exact = (vectors[close] * query).sum(axis=1)
            order = np.lexsort((ids[close], -exact))[:nearest]
            found += [(query_id, i, s) for i, s in zip(ids[close][order], exact[order], strict=True)]
    return found


def compared(stored: DataFrame, nearest: int) -> DataFrame:
    """Compare the queries of every bucket with its vectors: ``query_id``, ``id`` and ``score`` of the nearest in each block."""
    # At most one row for each table and signed axis, whatever the input.
    least = F.when(F.col("bucket") == COMMON, COMMON_BLOCKS).otherwise(0)
    sizes = stored.groupBy("bucket").agg(
        F.greatest(F.ceil(F.count_if(~F.col("asks")) / BLOCK), least).alias("blocks"), F.ceil(F.count_if("asks") / QUERY_BLOCK).alias("query_blocks")
    )
    sized = stored.join(F.broadcast(sizes.where("blocks > 0 and query_blocks > 0")), "bucket")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    searched = sized.where(~F.col("asks")).select("bucket", own("blocks").alias("block"), every("query_blocks").alias("query_block"), "id", "vector")
    renewed = [F.col(c).alias(c) for c in ("bucket", "id", "vector")]
    asked = sized.where("asks").select(every("blocks").alias("block"), own("query_blocks").alias("query_block"), *renewed)

    def compare(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        best = []
        if len(found) and len(queries):
            stacked = lambda part: np.frombuffer(b"".join(part["vector"]), np.float64).reshape(len(part), -1)
            best = best_of_block(found["id"].to_numpy(), stacked(found), queries["id"].to_numpy(), stacked(queries), nearest)
        return pd.DataFrame(best, columns=["query_id", "id", "score"])

    keys = ["bucket", "block", "query_block"]
    return searched.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "query_id long, id long, score double")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    nearest: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least_recall: float = 0.9,
    tables: int = TABLES,
    seed: int = 42,
) -> DataFrame:
    """Search all vectors for the nearest of every row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the inner
    product in double precision.  Rows with a null id, and vectors that are
    null, all zero or hold a null or non-finite component, take no part.
    Shorter vectors count as padded with zeros.  Of rows that share an id, the
    best score counts, and none is a neighbour of its own id.  At least the part
    ``least_recall`` of the true neighbours is found.
    """
    value = F.col(vector_col)
    usable = (
        F.col(id_col).isNotNull()
        & value.isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    clean = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), value.cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    clean = clean.withColumn("range", F.coalesce(F.floor(F.log2(length)), F.lit(0)))
    # At most one row for each binary exponent of a number.
    ranges = clean.groupBy("range").agg(F.count("id").alias("rows"), F.count_if("asks").alias("asks"), F.max(F.size("vector")).alias("width")).collect()
    asking, width = sum(r["asks"] for r in ranges), max((r["width"] for r in ranges), default=1)
    sizes = {r["range"]: r["rows"] for r in ranges if asking}
    padded = 1 << (width - 1).bit_length()

    def matrix(column: Iterable, columns: int) -> np.ndarray:
        x = np.zeros((len(column), columns))
        for row, vector in enumerate(column):
            x[row, : len(vector)] = vector
        return x

    def plan() -> tuple[int, int]:
        sample = clean.where("asks").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
        sample_ids, queries = sample["id"].to_numpy(), matrix(sample["vector"], padded)

        def nearest_of_part(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = pd.DataFrame({"query": [], "id": [], "score": [], "range": [], "vector": []})
            for batch in batches:
                ids = batch["id"].to_numpy()
                found = best_of_block(ids, matrix(batch["vector"], padded), sample_ids, queries, nearest)
                found = pd.DataFrame(found, columns=["query", "id", "score"]).merge(batch[["id", "range", "vector"]].drop_duplicates("id"), on="id")
                best = pd.concat([best, found] if len(best) else [found]).sort_values(["score", "id"], ascending=[False, True])
                best = best.drop_duplicates(["query", "id"]).groupby("query").head(nearest)
            yield best

        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        found = clean.mapInPandas(nearest_of_part, "query long, id long, score double, range long, vector array<double>")
        true = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query", "range", "vector").toPandas()
        of_query = pd.Index(sample_ids).get_indexer(true["query"])
        ranks = neighbour_ranks(queries, matrix(true["vector"], padded), of_query, tables, seed)
        return cheapest_plan(ranks, of_query, 2 * padded, sum(sizes.values()), asking, len(sizes), least_recall)

    used, probes = plan() if sizes else (0, 0)
    hashed_ranges = sorted(sizes)

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at : at + 2000]
                x = matrix(part["vector"], padded)
                ids, asks = part["id"].to_numpy(), part["asks"].to_numpy(bool)
                raw = np.array([v[:width].tobytes() for v in x], dtype=object)
                place = pd.Index(hashed_ranges, dtype="int64").get_indexer(part["range"])
                yield pd.DataFrame({"asks": False, "bucket": COMMON, "id": ids[place < 0], "vector": raw[place < 0]})
                yield pd.DataFrame({"asks": True, "bucket": COMMON, "id": ids[asks], "vector": raw[asks]})
                for table, scores in enumerate(axis_scores(x, used, seed)):
                    first = (np.arange(len(hashed_ranges)) * used + table) * 2 * padded
                    own = first[place[place >= 0]] + scores[place >= 0].argmax(axis=1)
                    yield pd.DataFrame({"asks": False, "bucket": own, "id": ids[place >= 0], "vector": raw[place >= 0]})
                    near = np.argpartition(-scores[asks], probes - 1, axis=1)[:, :probes]
                    for start in first:
                        yield pd.DataFrame({"asks": True, "bucket": (start + near).ravel(), "id": np.repeat(ids[asks], probes), "vector": np.repeat(raw[asks], probes)})

    stored = written(clean.mapInPandas(hashed, "asks boolean, bucket long, id long, vector binary"), "hash-tables")
    scored = compared(stored, nearest)
    if used:
        scored = written(scored, "neighbours")
        answered = scored.groupBy("query_id").agg(F.count_distinct("id").alias("n")).where(F.col("n") >= nearest)
        wanting = stored.where(F.col("asks") & (F.col("bucket") == COMMON)).join(answered, F.col("id") == F.col("query_id"), "left_anti")
        once = F.floor(F.col("bucket") / (2 * padded)) % used == 0
        everything = stored.where(~F.col("asks") & ((F.col("bucket") == COMMON) | once)).withColumn("bucket", F.lit(COMMON).cast("long"))
        scored = scored.unionByName(compared(everything.unionByName(wanting), nearest))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        scored.groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
