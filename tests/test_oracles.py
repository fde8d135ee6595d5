"""Every query with a DuckDB statement of its rules agrees with it.

Runs on the smallest scale and on the folder of odd rows (NULLs, repeated
rows and repeated keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from spendlens.plans import dataset
from tests.compare import assert_same

SQL_MODULES = (
    "spendlens.plans.backfill",
    "spendlens.plans.sql_model",
    "spendlens.sources.billing",
    "spendlens.sources.lineitem",
    "spendlens.operators.model",
    "spendlens.operators.anomaly",
    "spendlens.operators.reporting",
    "spendlens.operators.lines",
    "spendlens.operators.catalog",
    "spendlens.operators.teams",
    "spendlens.operators.feedback",
    "spendlens.operators.history",
    "spendlens.operators.incidents",
)
HELPERS = {"billing_lines", "typed_billing", "daily", "scored"}
# Queries whose values are compared exactly apart from fits and unit costs.
LOOSE = {"spend_forecast", "connector_forecast", "owner_forecast", "linear_trend_fit", "forecast_path",
         "budget_breach_forecast", "forecast_backtest", "monthly_cost_bridge"}


def _registry():
    pairs = []
    for name in sorted(dir(dataset)):
        fn = getattr(dataset, name)
        if name.startswith("_") or name in HELPERS or not callable(fn) or fn.__module__ != dataset.__name__:
            continue
        for module_name in SQL_MODULES:
            module = importlib.import_module(module_name)
            sql = getattr(module, name.upper() + "_SQL", None)
            if sql is not None:
                pairs.append((name, fn, sql))
                break
    return pairs


REGISTRY = _registry()


def test_registry_is_wide():
    assert len(REGISTRY) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", REGISTRY, ids=[r[0] for r in REGISTRY])
def test_query_matches_sql(spark, data_root, folder, name, fn, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} is absent")
    tol = 0.0101 if name in LOOSE else 0.0001
    ordered = name == "anomaly_export"
    # Unit costs may differ by a cent at a half-cent near-tie.
    assert_same(fn(spark, data_dir), sql, data_dir, tol=tol, ordered=ordered, within_a_cent=("cost_per_million_rows_usd",))
