"""Scoring agrees with a brute-force, row-by-row statement of the rules on
random series with missing costs, flat stretches and several environments."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from spendlens.operators import anomaly

SCHEMA = ("usage_date date, connector string, owner string, environment string, rows_synced bigint, "
          "connector_cost_usd double, warehouse_cost_usd double, total_cost_usd double, "
          "cost_per_million_rows_usd double")


def _median(values, minimum):
    vals = sorted(v for v in values if v is not None)
    if len(vals) < minimum:
        return None
    n = len(vals)
    return (vals[(n - 1) // 2] + vals[n // 2]) / 2.0


def _r2(v):
    return float(np.rint(v * 100.0) / 100.0) + 0.0


def brute_force(costs, window=28, minimum=14, threshold=4.0):
    out = []
    meds, devs = [], []
    for t, x in enumerate(costs):
        m = _median(costs[max(0, t - window):t], minimum)
        prior = costs[t - 1] if t > 0 else None
        dev = abs(prior - m) if prior is not None and m is not None else None
        meds.append(m)
        devs.append(dev)
        mad = _median(devs[max(0, t - window + 1):t + 1], minimum)
        score = 0.0
        if x is not None and m is not None and mad is not None and mad != 0:
            q = 0.6745 * (x - m) / mad
            if math.isfinite(q):
                score = _r2(q)
        excess = 0.0 if x is None or m is None else _r2(max(x - m, 0.0))
        out.append((None if m is None else _r2(m), score, score >= threshold, excess))
    return out


def _series(rng, n):
    level = rng.choice([50.0, 100.0, 1000.0])
    costs = []
    for _ in range(n):
        r = rng.random()
        if r < 0.08:
            costs.append(None)
        elif r < 0.15:
            costs.append(round(level * rng.uniform(2, 5), 2))
        elif r < 0.3:
            costs.append(level)
        else:
            costs.append(round(level * rng.uniform(0.8, 1.2), 2))
    return costs


def test_random_series_match_brute_force(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    start = dt.date(2026, 1, 1)
    for c in range(12):
        n = rng.randint(10, 90)
        # Environments interleave in one series: the order within a date is by environment.
        costs = _series(rng, n)
        envs = ["production", "staging"] if c % 3 == 0 else ["production"]
        ordered = []
        day = 0
        i = 0
        while i < n:
            for env in envs:
                if i < n:
                    ordered.append((start + dt.timedelta(days=day), env, costs[i]))
                    i += 1
            day += rng.choice([1, 1, 1, 2, 5])
        for (d, env, cost), result in zip(ordered, brute_force([o[2] for o in ordered])):
            rows.append((d, f"c{c}", "team", env, 100, cost, 0.0, cost, None))
            expected[(f"c{c}", d, env)] = result
    daily = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = anomaly.anomaly_scoring(daily).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[(r["connector"], r["usage_date"], r["environment"])]
        assert (r["baseline_cost_usd"], r["anomaly_score"], r["is_anomaly"], r["excess_cost_usd"]) == want
