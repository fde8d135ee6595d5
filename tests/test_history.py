"""Laws of the charge ledger and of what is read from a connector's history.

All billing lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from pyspark.sql import functions as F

from spendlens.operators import anomaly, history
from spendlens.operators.lines import exported_before, late_line_report, line_latest_version
from spendlens.operators.model import daily_cost_model
from spendlens.plans import dataset, ledger
from spendlens.sources.billing import read_table, type_billing

UTC = dt.timezone.utc
START = dt.date(2026, 1, 1)


def _daily(lines):
    return daily_cost_model(type_billing(lines))


def test_loads_in_turn_equal_one_load_and_months_sum_to_the_current_lines(spark, sf_small, tmp_out):
    lines, teams = read_table(spark, sf_small, "billing_lines"), read_table(spark, sf_small, "owner_teams")
    for month in (1, 3, 5):
        ledger.book_charges(spark, lines.where(exported_before(dt.datetime(2026, month, 17, tzinfo=UTC))), teams, tmp_out)
    booked = ledger.book_charges(spark, lines, teams, tmp_out).drop("closed")
    once = dataset.month_end_chargeback(spark, sf_small)
    assert sorted(map(str, booked.select(*once.columns).collect())) == sorted(map(str, once.collect()))
    current = type_billing(line_latest_version(lines)).where("usage_date IS NOT NULL")
    totals = {r[0]: r[1] for r in current.groupBy(F.trunc("usage_date", "MM")).agg(F.sum("total_cost_usd")).collect()}
    months = {r[0]: r[1] for r in booked.groupBy("usage_month").agg(F.sum("amount_usd")).collect()}
    assert totals.keys() == months.keys() and all(abs(totals[m] - months[m]) < 0.005 for m in totals)


def _best_split(costs: list[float]) -> tuple[int, float, float]:
    splits = [(i, median(costs[i - 28 : i]), median(costs[i : i + 28])) for i in range(28, len(costs) - 27)]
    return min(splits, key=lambda s: (-round(abs(s[2] - s[1]), 6), s[0]))


def test_drivers_sum_to_the_increase_of_the_day(spark, sf_small):
    daily = dataset.daily(spark, sf_small)
    series = {}
    for r in history.connector_series(daily).orderBy("usage_date").collect():
        series.setdefault(r["connector"], []).append((r["usage_date"], r["cents"] / 100))
    days = {}
    for r in dataset.anomaly_drivers(spark, sf_small).collect():
        days.setdefault((r["connector"], r["usage_date"]), []).append(r)
    flags = anomaly.anomaly_flags(anomaly.anomaly_scoring(daily)).select("connector", "usage_date").distinct().count()
    assert len(days) == flags > 0
    for (connector, date), drivers in days.items():
        earlier = [y for d, y in series[connector] if d < date][-28:]
        cost = dict(series[connector])[date]
        assert abs(sum(r["increase_usd"] for r in drivers) - (cost - sum(earlier) / len(earlier))) < 0.001
        assert sorted(r["driver_rank"] for r in drivers) == list(range(1, len(drivers) + 1))


def test_lag_profile_counts_the_late_lines_of_the_report(spark, sf_small):
    lines = read_table(spark, sf_small, "billing_lines")
    late = {r[0]: r[1] for r in late_line_report(lines).groupBy("connector").agg(F.sum("late_lines")).collect()}
    profile = dataset.export_lag_profile(spark, sf_small).collect()
    assert {r["connector"]: r["late_lines"] for r in profile if r["late_lines"]} == late
    assert all(r["min_lag_days"] <= r["p50_lag_days"] <= r["p90_lag_days"] <= r["p95_lag_days"] <= r["p99_lag_days"] <= r["max_lag_days"] for r in profile)
