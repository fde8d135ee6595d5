"""Connected components of a graph held as a table of links.

Alternating large-star and small-star steps rewire every node to the smallest
node of its component.  No node's neighbours are ever gathered in one row, so
a node with a third of all links is only a skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import written


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = written(both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root")), "lowest")
    return (
        both.join(lowest, "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.col("root").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    lowest = written(links.groupBy("node").agg(F.min("low").alias("root")), "lowest")
    moved = links.join(lowest, "node").select(F.col("low").alias("node"), F.col("root").alias("low"))
    return (
        moved.where(F.col("node") != F.col("low"))
        .unionByName(lowest.select("node", F.col("root").alias("low")))
        .distinct()
    )


def _state(links: DataFrame) -> tuple:
    check = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), check).first())


def component_roots(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has the columns ``node`` and ``low`` (longs, ``low`` below
    ``node``).  The result has one row per node that is not itself a root.
    Without links it is empty.
    """
    links = written(links.distinct(), "links")
    state = _state(links)
    while state[0]:
        links = written(_small_star(written(_large_star(links), "links")), "links")
        before, state = state, _state(links)
        if before == state:
            break
    return links
