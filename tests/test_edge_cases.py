"""Edge cases built from small rows: empty flags, missing owners, ties, single dates."""

from __future__ import annotations

import datetime as dt

from spendlens.operators import anomaly, reporting

SCHEMA = ("usage_date date, connector string, owner string, environment string, rows_synced bigint, "
          "connector_cost_usd double, warehouse_cost_usd double, total_cost_usd double, "
          "cost_per_million_rows_usd double")
DAY = dt.date(2026, 7, 31)


def _row(days_back, connector, owner, cost, environment="production"):
    return (DAY - dt.timedelta(days=days_back), connector, owner, environment, 10, cost, 0.0, cost, None)


def test_summary_without_anomalies_or_owners(spark):
    daily = spark.createDataFrame([_row(i, "a", None, 10.0) for i in range(5)], SCHEMA)
    scored = anomaly.anomaly_scoring(daily)
    row = reporting.kpi_summary(daily, scored).first()
    assert row["anomaly_count"] == 0 and row["identified_excess_cost_usd"] == 0.0
    assert row["highest_cost_owner"] is None and row["last_30_day_cost_usd"] == 50.0
    assert reporting.review_queue(scored).count() == 0
    assert reporting.top_owner(daily).first()["highest_cost_owner"] is None


def test_tied_owners_go_to_the_smaller_name(spark):
    rows = [_row(0, "a", "zeta", 5.0), _row(0, "b", "alpha", 5.0), _row(1, "c", None, 100.0)]
    daily = spark.createDataFrame(rows, SCHEMA)
    spend = {r["owner"]: r for r in reporting.owner_spend(daily).collect()}
    assert spend["alpha"]["spend_rank"] == 1 and spend["zeta"]["spend_rank"] == 2
    assert spend["alpha"]["share"] == 0.5
    assert reporting.top_owner(daily).first()["highest_cost_owner"] == "alpha"
    assert reporting.trailing_30_day_spend(daily).first()["last_30_day_cost_usd"] == 110.0


def test_trailing_period_counts_calendar_days(spark):
    rows = [_row(0, "a", "o", 1.0), _row(29, "a", "o", 2.0), _row(30, "a", "o", 4.0)]
    daily = spark.createDataFrame(rows, SCHEMA)
    row = reporting.trailing_30_day_spend(daily).first()
    assert row["last_30_day_cost_usd"] == 3.0
    assert row["period_start"] == DAY - dt.timedelta(days=29) and row["period_end"] == DAY


def test_review_queue_orders_by_excess_then_keys(spark):
    scored = spark.createDataFrame(
        [
            (DAY, "b", "o", "p", 10.0, 1.0, 5.0, True, 9.0),
            (DAY, "a", "o", "p", 10.0, 1.0, 9.5, True, 9.0),
            (DAY, "c", "o", "p", 2500.5, 1.0, 0.25, True, 1234.5),
            (DAY, "d", "o", "p", 10.0, 1.0, 1.0, False, 99.0),
        ],
        "usage_date date, connector string, owner string, environment string, total_cost_usd double, "
        "baseline_cost_usd double, anomaly_score double, is_anomaly boolean, excess_cost_usd double",
    )
    queue = reporting.review_queue(scored).collect()
    assert [r["connector"] for r in queue] == ["c", "a", "b"]
    assert [r["queue_rank"] for r in queue] == [1, 2, 3]
    assert queue[0]["cost_label"] == "$2,500" and queue[0]["excess_label"] == "$1,234"
    assert queue[0]["score_label"] == "0.2"


def test_trend_series_on_one_date(spark):
    daily = spark.createDataFrame([_row(0, "a", "o", 7.0)], SCHEMA)
    row = reporting.cost_trend_series(daily).first()
    assert (row["position"], row["x_fraction"], row["depth_fraction"]) == (0, 0.0, 0.0)
    rng = reporting.trend_range(daily).first()
    assert (rng["low_label"], rng["high_label"], rng["date_count"]) == ("Low $7", "High $7", 1)


def test_environments_interleave_in_one_series_unless_split(spark):
    rows = []
    for i in range(40):
        rows.append(_row(40 - i, "a", "o", 100.0 + (i % 3), "production"))
        rows.append(_row(40 - i, "a", "o", 5.0 + (i % 2), "staging"))
    daily = spark.createDataFrame(rows, SCHEMA)
    mixed = anomaly.anomaly_scoring(daily)
    split = anomaly.multi_environment_scoring(daily)
    assert mixed.count() == split.count() == 80
    staging_split = split.where("environment = 'staging'").orderBy("usage_date").collect()
    assert staging_split[-1]["baseline_cost_usd"] in (5.0, 5.5, 6.0)
    staging_mixed = mixed.where("environment = 'staging'").orderBy("usage_date").collect()
    assert staging_mixed[-1]["baseline_cost_usd"] > 6.0
