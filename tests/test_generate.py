"""Generator laws: shape, noise bounds, determinism and spikes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendlens.operators.generate import default_spike_plan, spike_injection, synthetic_billing


def _catalog(spark):
    # A small made-up catalog for the test.
    rows = [("alpha", "team_a", 82.0, 1_800_000), ("beta", "team_b", 63.0, 920_000),
            ("gamma", "team_c", 58.0, 780_000), ("delta", "team_d", 41.0, 310_000),
            ("epsilon", "team_e", 74.0, 540_000)]
    return spark.createDataFrame(rows, "connector string, owner string, base_cost_usd double, base_rows bigint")


def test_shape_and_laws(spark):
    cat = _catalog(spark)
    rows = synthetic_billing(cat).collect()
    assert len(rows) == 181 * 5
    assert min(r["usage_date"] for r in rows) == dt.date(2026, 2, 1)
    assert max(r["usage_date"] for r in rows) == dt.date(2026, 7, 31)
    base = {r["connector"]: r["base_cost_usd"] for r in cat.collect()}
    for r in rows:
        uniform = r["warehouse_cost_usd"] - 0.000014 * r["rows_synced"]
        assert 4.99 <= uniform <= 12.01
        d = (r["usage_date"] - dt.date(2026, 2, 1)).days
        w = 0.82 if r["usage_date"].weekday() >= 5 else 1.0
        assert r["connector_cost_usd"] / (base[r["connector"]] * w * (1 + 0.0012 * d)) >= 0.72 - 0.01
        assert r["environment"] == "production"


def test_same_seed_same_rows_whatever_the_partitioning(spark):
    cat = _catalog(spark)
    one = synthetic_billing(cat.coalesce(1)).orderBy("connector", "usage_date").collect()
    many = synthetic_billing(cat.repartition(5)).orderBy("connector", "usage_date").collect()
    other = synthetic_billing(cat, seed=7).orderBy("connector", "usage_date").collect()
    assert one == many and one != other


def test_noise_is_roughly_normal(spark):
    cat = _catalog(spark)
    rows = synthetic_billing(cat, days=2000).where((F.weekday("usage_date") < 5) & (F.col("connector") == "alpha"))
    trend = F.lit(1.0) + F.lit(0.0012) * F.datediff("usage_date", F.lit("2026-02-01"))
    stats = rows.select((F.col("connector_cost_usd") / (F.lit(82.0) * trend)).alias("e")).agg(
        F.avg("e"), F.stddev("e")
    ).first()
    assert abs(stats[0] - 1.0) < 0.01
    assert abs(stats[1] - 0.075) < 0.01


def test_spikes_scale_only_planned_rows(spark):
    cat = _catalog(spark)
    plain = {(r["connector"], r["usage_date"]): r for r in synthetic_billing(cat).collect()}
    spiked = {(r["connector"], r["usage_date"]): r for r in spike_injection(cat).collect()}
    plan = {(r["connector"], r["day_index"]): r["factor"] for r in default_spike_plan(cat).collect()}
    assert set(plan) == {("alpha", 143), ("beta", 151), ("delta", 160), ("epsilon", 167)}
    changed = 0
    for key, row in plain.items():
        s = spiked[key]
        d = (key[1] - dt.date(2026, 2, 1)).days
        factor = plan.get((key[0], d))
        if factor is None:
            assert s == row
            continue
        changed += 1
        assert abs(s["connector_cost_usd"] - row["connector_cost_usd"] * factor) <= 0.01 * factor + 0.01
        assert abs(s["rows_synced"] - row["rows_synced"] * factor) <= factor + 1
        extra = 0.000014 * (s["rows_synced"] - row["rows_synced"])
        assert abs(s["warehouse_cost_usd"] - row["warehouse_cost_usd"] - extra) <= 0.011
    assert changed == 4 and len(spiked) == len(plain)
