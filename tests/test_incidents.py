"""Laws of incidents, planted spikes, shared-out spend and month-to-month changes.

All billing lines, flags and verdicts built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spendlens.operators import anomaly, history, incidents
from spendlens.plans import dataset

DAY = dt.date(2026, 3, 30)
TYPED = "usage_date date, connector string, owner string, environment string, rows_synced long, connector_cost_usd double, warehouse_cost_usd double, total_cost_usd double"


def _day(offset: int) -> dt.date:
    return DAY + dt.timedelta(days=offset)


def _line(offset: int, owner: str | None, cost: float | None, connector: str = "c", rows: int = 10):
    return (_day(offset), connector, owner, "production", rows, 0.0, 0.0, cost)


def test_incidents_close_after_the_gap_and_take_reviews_of_unflagged_days(spark):
    flags = spark.createDataFrame([("c", _day(i), 1.1, 4.0 + i) for i in (0, 0, 3, 7, 10)], "connector string, usage_date date, excess_cost_usd double, anomaly_score double")
    at = lambda hour: dt.datetime(2026, 5, 1, hour)
    verdicts = [(1, "c", _day(2), "waste", at(3)), (2, "c", _day(0), "expected", at(3)), (3, "c", _day(3), None, at(9)), (4, "c", _day(5), "waste", at(8)), (5, "C", _day(8), "waste", at(1))]
    feedback = spark.createDataFrame(verdicts, "feedback_id long, connector string, usage_date date, verdict string, submitted_at timestamp")
    found = {r["start_date"]: r for r in incidents.anomaly_incidents(flags, feedback).collect()}
    assert {k: (r["end_date"], r["flagged_days"], r["excess_usd"], r["verdict"], r["first_reviewed_at"]) for k, r in found.items()} == {
        _day(0): (_day(3), 2, 3.3, "expected", at(3)),
        _day(7): (_day(10), 2, 2.2, None, None),
    }
    assert incidents.anomaly_incidents(flags.where("false"), feedback).count() == 0


def test_incidents_keep_the_whole_excess(spark, sf_small):
    total = dataset.identified_excess(spark, sf_small).first()[0]
    assert dataset.anomaly_incidents(spark, sf_small).agg(F.sum("excess_usd")).first()[0] == pytest.approx(total, abs=0.005)


def test_planted_spikes_score_as_if_they_had_been_billed(spark):
    costs = [100.0 + (i * 7919) % 13 for i in range(45)]
    daily = lambda values: spark.createDataFrame([_line(i, "o", c) for i, c in enumerate(values)], TYPED).withColumn("cost_per_million_rows_usd", F.lit(1.0))
    factor, last = 1.2, len(costs) - 1
    clean = anomaly.score_frame(daily(costs)).where("NOT is_anomaly AND mad_usd IS NOT NULL").select(F.date_diff("usage_date", F.lit(DAY))).collect()
    caught = 0
    for (day,) in clean:
        changed = [c * factor if i == day else c for i, c in enumerate(costs[: min(day, last) + 1])]
        caught += anomaly.anomaly_scoring(daily(changed)).where(F.col("usage_date") == _day(day)).first()["is_anomaly"]
    found = {r["factor"]: r for r in incidents.spike_recovery_test(daily(costs), [1.01, factor, 3.0]).collect()}
    assert (found[factor]["tested_rows"], found[factor]["caught_rows"]) == (len(clean), caught)
    assert found[1.01]["recall"] <= found[factor]["recall"] <= found[3.0]["recall"] == 1.0


def test_charges_sum_to_the_current_spend(spark, sf_small):
    months = defaultdict(float)
    for row in dataset.daily_cost_current(spark, sf_small).collect():
        months[row["usage_date"].replace(day=1)] += row["total_cost_usd"] or 0
    charged = dataset.unowned_cost_allocation(spark, sf_small).groupBy("month").agg(F.sum("charged_usd")).collect()
    assert {r[0]: round(r[1], 2) for r in charged} == {m: round(v, 2) for m, v in months.items()}


def test_a_cost_bridge_splits_changes_into_volume_and_price(spark):
    rows = [_line(0, "o", 10.0, " C ", 100), _line(5, "o", 30.0, "c", 200), _line(0, "o", 5.0, "gone"), _line(5, "o", 4.0, "born"), _line(40, "o", 1.0, "c", 0)]
    found = {(r["connector"], r["month"].month): tuple(r)[2:] for r in history.monthly_cost_bridge(spark.createDataFrame(rows, TYPED)).collect()}
    assert found == {
        ("c", 4): ("continued", 10.0, 30.0, 20.0, 10.0, 10.0), ("gone", 4): ("stopped", 5.0, 0.0, -5.0, None, None),
        ("born", 4): ("new", 0.0, 4.0, 4.0, None, None), ("c", 5): ("no_volume", 30.0, 1.0, -29.0, None, None), ("born", 5): ("stopped", 4.0, 0.0, -4.0, None, None),
    }
