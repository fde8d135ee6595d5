"""Approximate per-connector statistics against exact brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spendlens.operators.lines import approx_distinct_resources, approx_line_cost_quantiles
from spendlens.sources.billing import read_table


def test_quantiles_fall_in_the_rank_band(spark, sf_mid):
    lines = read_table(spark, sf_mid, "billing_lines")
    approx = {r["connector"]: r for r in approx_line_cost_quantiles(lines).collect()}
    costs = (
        lines.where(F.col("connector").isNotNull() & F.col("total_cost_usd").isNotNull()
                    & ~F.isnan("total_cost_usd"))
        .groupBy("connector").agg(F.collect_list("total_cost_usd").alias("v")).collect()
    )
    assert len(costs) == len(approx)
    for row in costs:
        values = sorted(row["v"])
        got = approx[row["connector"]]
        assert got["line_count"] == len(values)
        assert got["p50_usd"] <= got["p90_usd"] <= got["p99_usd"]
        for q, col in ((0.5, "p50_usd"), (0.9, "p90_usd"), (0.99, "p99_usd")):
            share = sum(1 for v in values if v <= got[col]) / len(values)
            below = sum(1 for v in values if v < got[col]) / len(values)
            # some rank of the returned value lies within q +- 0.01
            assert below <= q + 0.01 and share >= q - 0.01, (row["connector"], q, below, share)


def test_distinct_resources_within_five_percent(spark, sf_mid):
    lines = read_table(spark, sf_mid, "billing_lines")
    exact = {
        r["connector"]: (r["n"], r["d"])
        for r in lines.groupBy("connector").agg(F.count(F.lit(1)).alias("n"),
                                                F.count_distinct("resource").alias("d")).collect()
    }
    got = approx_distinct_resources(lines).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r["connector"]]
        assert r["line_count"] == n
        assert math.isclose(r["distinct_resources_approx"], d, rel_tol=0.05, abs_tol=0.5)
