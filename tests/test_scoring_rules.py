"""Hand-derived series for the scoring and forecast rules."""

from __future__ import annotations

import datetime as dt

import pytest

from spendlens.operators import anomaly

START = dt.date(2026, 1, 1)


def _daily(spark, costs, step_days=1, connector="c1"):
    rows = [
        (START + dt.timedelta(days=i * step_days), connector, "team", "production", 1000, c, 0.0, c, None)
        for i, c in enumerate(costs)
    ]
    schema = ("usage_date date, connector string, owner string, environment string, rows_synced bigint, "
              "connector_cost_usd double, warehouse_cost_usd double, total_cost_usd double, "
              "cost_per_million_rows_usd double")
    return spark.createDataFrame(rows, schema)


def _last(spark, costs, step_days=1):
    frame = anomaly.score_frame(_daily(spark, costs, step_days))
    return frame.orderBy("usage_date").collect()[-1]


RAMP = [100.0 + t for t in range(27)]

CASES = {
    "n14": ([100.0 + t for t in range(14)], None, None, 0.0, False, 0.0),
    "n15": ([100.0 + t for t in range(15)], 106.5, None, 0.0, False, 7.5),
    "early": ([100.0 + t for t in range(26)] + [200.0], 112.5, None, 0.0, False, 87.5),
    "ramp": (RAMP + [200.0], 113.0, 9.75, 6.02, True, 87.0),
    "edge": (RAMP + [170.77], 113.0, 9.75, 4.0, True, 57.77),
    "drop": (RAMP + [0.0], 113.0, 9.75, -7.82, False, 0.0),
    "null": (RAMP + [None], 113.0, 9.75, 0.0, False, 0.0),
    "flat": ([100.0] * 40 + [1000.0], 100.0, 0.0, 0.0, False, 900.0),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_scoring_case(spark, name):
    costs, baseline, mad, score, flagged, excess = CASES[name]
    row = _last(spark, costs)
    assert row["baseline_cost_usd"] == baseline
    assert row["mad_usd"] == mad
    assert row["anomaly_score"] == score
    assert row["is_anomaly"] is flagged
    assert row["excess_cost_usd"] == excess


def test_frames_count_rows_not_days(spark):
    row = _last(spark, RAMP + [200.0], step_days=3)
    assert (row["baseline_cost_usd"], row["mad_usd"], row["anomaly_score"]) == (113.0, 9.75, 6.02)


def test_first_residual_and_first_mad(spark):
    rows = anomaly.score_frame(_daily(spark, [100.0 + t for t in range(40)])).orderBy("usage_date").collect()
    first_residual = next(i for i, r in enumerate(rows) if r["residual_usd"] is not None)
    first_mad = next(i for i, r in enumerate(rows) if r["mad_usd"] is not None)
    assert (first_residual, first_mad) == (14, 27)


def test_window_shorter_than_history_is_rejected(spark):
    with pytest.raises(ValueError):
        anomaly.score_frame(_daily(spark, [1.0] * 5), window=10)


def test_later_rows_never_change_earlier_scores(spark):
    costs = [100.0 + (t % 7) * 3 for t in range(60)]
    short = anomaly.anomaly_scoring(_daily(spark, costs[:45])).orderBy("usage_date").collect()
    full = anomaly.anomaly_scoring(_daily(spark, costs + [999.0])).orderBy("usage_date").collect()
    assert short == full[:45]


def test_connectors_do_not_affect_each_other(spark):
    a = _daily(spark, RAMP + [200.0], connector="a")
    b = _daily(spark, [50.0] * 28, connector="b")
    alone = anomaly.anomaly_scoring(a).orderBy("usage_date").collect()
    mixed = anomaly.anomaly_scoring(a.unionByName(b)).where("connector = 'a'").orderBy("usage_date").collect()
    assert alone == mixed


def _platform(spark, totals):
    rows = [(START + dt.timedelta(days=i), "c1", "team", "production", 1, t, 0.0, t, None) for i, t in enumerate(totals)]
    schema = ("usage_date date, connector string, owner string, environment string, rows_synced bigint, "
              "connector_cost_usd double, warehouse_cost_usd double, total_cost_usd double, "
              "cost_per_million_rows_usd double")
    return spark.createDataFrame(rows, schema)
