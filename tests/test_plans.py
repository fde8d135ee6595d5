"""Physical-plan checks and order/partitioning invariance."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spendlens.operators import anomaly, reporting
from spendlens.operators.model import daily_cost_model
from spendlens.sources.billing import read_table, type_billing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scorer_plan_is_jvm_only_with_one_exchange_over_the_model(spark, sf_small):
    daily = daily_cost_model(type_billing(read_table(spark, sf_small, "billing_lines")))
    plan = _plan(anomaly.anomaly_scoring(daily))
    assert plan.count("Exchange") == 2  # the model's aggregation, then the series key
    assert "hashpartitioning(connector" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("collect_list") == 2


def test_scan_prunes_columns(spark, sf_small):
    daily = daily_cost_model(type_billing(read_table(spark, sf_small, "billing_lines")))
    plan = _plan(daily.select("usage_date", "total_cost_usd"))
    assert "resource" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_results_ignore_row_order_and_partitioning(spark, sf_small):
    raw = read_table(spark, sf_small, "billing_lines")
    one = anomaly.anomaly_scoring(daily_cost_model(type_billing(raw.coalesce(1))))
    many = anomaly.anomaly_scoring(daily_cost_model(type_billing(raw.repartition(7).orderBy("line_id"))))
    keys = ["connector", "usage_date", "owner", "environment"]
    assert one.orderBy(*keys).collect() == many.orderBy(*keys).collect()


def test_spend_ranks_continue_over_ranges(spark):
    # Made-up spend with ties, a NULL name and zeros, ranked in several ranges.
    rows = [("2026-03-01", f"c{i:03d}" if i else None, float(i * 7 % 40)) for i in range(200)]
    daily = spark.createDataFrame(rows, "usage_date string, connector string, total_cost_usd double").withColumn(
        "usage_date", F.col("usage_date").cast("date"))
    daily = daily.withColumns({c: F.lit(None) for c in reporting.DAILY_COLUMNS if c not in daily.columns})
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        shared = reporting.connector_cost_share(daily)
        found = shared.orderBy("spend_rank").collect()
    finally:
        spark.conf.set(setting, before)
    expected = sorted(rows, key=lambda r: (-r[2], r[1] is None, r[1] or ""))
    assert [(r["connector"], r["spend_rank"]) for r in found] == [(r[1], i) for i, r in enumerate(expected, 1)]
    total, running = sum(r[2] for r in rows), 0.0
    for row, (_, _, cost) in zip(found, expected, strict=True):
        running += cost
        assert abs(row["share"] - cost / total) < 1e-12 and abs(row["cumulative_share"] - running / total) < 1e-12
    assert found[-1]["cumulative_share"] == 1.0
