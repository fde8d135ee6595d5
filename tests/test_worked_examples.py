"""Catalog, team and delivery rules on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from spendlens.operators import catalog, teams

UTC = dt.timezone.utc
TREE = "team string, parent_team string, alert_channel string"


def _line(number, day, exported, connector="c1", owner="o1", cost=2.0, export=1):
    return (number, day, connector, owner, "production", 10, 1.0, 1.0, cost, "sku", "res", export,
            dt.datetime(2026, 6, exported, 12, tzinfo=UTC))


def _teams(spark):
    # top > middle > leaf; x and y are each other's parent, below hangs from x.
    rows = [("top", None, "#top"), ("middle", "top", None), ("leaf", "middle", None), ("stray", "unlisted", None),
            ("x", "y", None), ("y", "x", None), ("below", "x", None)]
    return spark.createDataFrame(rows, TREE)


def test_spend_rolls_up_the_tree_but_not_through_a_cycle(spark):
    spend = [("leaf", 1.0), ("middle", 2.0), ("x", 4.0), ("below", 8.0), ("nobody", 16.0)]
    found = teams.team_rollup(spark.createDataFrame(spend, "owner string, total_cost_usd double"), _teams(spark))
    assert {r["team"]: (r["depth"], r["root_team"], r["direct_cost_usd"], r["rollup_cost_usd"])
            for r in found.where("team != 'below'").collect()} == {
        "top": (0, "top", 0.0, 3.0),
        "middle": (1, "top", 2.0, 3.0),
        "leaf": (2, "top", 1.0, 1.0),
        "stray": (0, "stray", 0.0, 0.0),
        "x": (None, None, 4.0, None),
        "y": (None, None, 0.0, None),
        "nobody": (0, "nobody", 16.0, 16.0),
    }


def test_alerts_go_to_the_nearest_channel_above(spark):
    day = dt.date(2026, 6, 1)
    owners = ["leaf", "top", "x", "below", "stray", "nobody", None]
    flags = spark.createDataFrame([(day, "c", o, "p", 9.0, 5.0) for o in owners],
                                  "usage_date date, connector string, owner string, environment string, "
                                  "excess_cost_usd double, anomaly_score double")
    found = {r["owner"]: (r["routed_team"], r["alert_channel"], r["hops"])
             for r in teams.alert_routing(flags, _teams(spark)).collect()}
    nowhere = (None, None, None)
    assert found == {"leaf": ("top", "#top", 2), "top": ("top", "#top", 0), "x": nowhere, "below": nowhere,
                     "stray": nowhere, "nobody": nowhere, None: nowhere}


def test_catalog_matches_other_spellings_and_active_dates(spark):
    day = dt.date
    known = spark.createDataFrame(
        [("Shop", "o1", day(2026, 6, 2), day(2026, 6, 4)), ("shop", "o2", day(2026, 1, 1), None)],
        "connector string, owner string, created_date date, retired_date date")
    billed = [("shop", "o1", day(2026, 6, 1)), (" SHOP", "o2", day(2026, 6, 2)), (" SHOP", "o1", day(2026, 6, 4)),
              (" SHOP", None, None), ("other", "o1", day(2026, 6, 1)), (None, "o1", day(2026, 6, 1))]
    billing = spark.createDataFrame(billed, "connector string, owner string, usage_date date")
    assert {tuple(r) for r in catalog.catalog_conformance(billing, known).collect()} == {
        ("shop", 1, True, "Shop", 0, 1),
        (" SHOP", 3, False, "Shop", 1, 1),
        ("other", 1, False, None, 0, 0),
    }


def test_budgets_are_compared_by_month_and_exact_name(spark):
    day = dt.date
    daily = spark.createDataFrame(
        [(day(2026, 5, 31), "a", 10.0), (day(2026, 6, 1), "a", 30.0), (day(2026, 6, 2), "a", 20.01),
         (day(2026, 6, 2), "A", 99.0), (day(2026, 6, 2), "zero", None)],
        "usage_date date, connector string, total_cost_usd double")
    known = spark.createDataFrame([("a", 50.0), ("zero", 0.0), ("free", None)], "connector string, monthly_budget_usd double")
    found = catalog.budget_status(daily, known)
    assert {tuple(r) for r in found.select("connector", "month", "spend_usd", "over_budget").collect()} == {
        ("a", day(2026, 5, 1), 10.0, False), ("a", day(2026, 6, 1), 50.01, True), ("zero", day(2026, 6, 1), 0.0, False)}
    assert {r["utilisation"] for r in found.where("month = '2026-05-01' or connector = 'zero'").collect()} == {0.2, None}
