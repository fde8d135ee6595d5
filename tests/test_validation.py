"""Ingest, typing by name and the validation rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spendlens.operators.model import daily_cost_model
from spendlens.sources.billing import (
    billing_checks,
    ingest_billing,
    read_billing_lines,
    required_columns_check,
    type_billing,
)

HEADER = ["usage_date", "connector", "owner", "environment", "rows_synced",
          "connector_cost_usd", "warehouse_cost_usd", "total_cost_usd"]


def _raw(spark, rows, columns=HEADER):
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(rows, schema)


def test_missing_columns_message(spark):
    raw = _raw(spark, [("2026-01-01",)], ["usage_date"])
    with pytest.raises(ValueError, match="Missing required columns: connector, connector_cost_usd, owner, "
                                         "rows_synced, total_cost_usd, warehouse_cost_usd"):
        ingest_billing(raw)
    check = required_columns_check(raw).collect()
    assert len(check) == 6 and [r["missing_column"] for r in check] == sorted(r["missing_column"] for r in check)


def test_empty_input_fails(spark):
    with pytest.raises(ValueError, match="Input data is empty"):
        ingest_billing(_raw(spark, []))


def test_negative_total_fails_but_negative_part_passes(spark):
    ok = _raw(spark, [("2026-01-01", "a", "o", "production", "10", "-1.00", "3.00", "2.00")])
    assert ingest_billing(ok).count() == 1
    bad = _raw(spark, [("2026-01-01", "a", "o", "production", "10", "1.00", "3.00", "-0.01")])
    with pytest.raises(ValueError, match="Costs must be non-negative"):
        ingest_billing(bad)


def test_absent_environment_passes_ingest_but_not_the_model(spark):
    cols = [c for c in HEADER if c != "environment"]
    raw = _raw(spark, [("2026-01-01", "a", "o", "10", "1.00", "2.00", "3.00")], cols)
    typed = ingest_billing(raw)
    with pytest.raises(ValueError, match="Missing required columns: environment"):
        daily_cost_model(typed)


def test_strict_dates_and_nan(spark):
    rows = [
        ("2026-03-05", "a", "o", "p", "1", "1", "1", "NaN"),
        ("2026/03/05", "a", "o", "p", "1", "1", "1", "2"),
        ("20260305", "a", "o", "p", "1", "1", "1", "2"),
        ("05-03-2026", "a", "o", "p", "1", "1", "1", "2"),
        (" 2026-03-05 ", "a", "o", "p", "1", "1", "1", "2"),
        ("2026-03-05T00:00:00", "a", "o", "p", "1", "1", "1", "2"),
        ("2026-02-30", "a", "o", "p", "1", "1", "1", "2"),
    ]
    typed = type_billing(_raw(spark, rows)).collect()
    assert [r["usage_date"] is not None for r in typed] == [True] + [False] * 6
    assert typed[0]["total_cost_usd"] is None


def test_csv_binds_by_name_in_any_order(spark, tmp_out):
    reordered = list(reversed(HEADER)) + ["extra"]
    path = os.path.join(tmp_out, "billing.csv")
    with open(path, "w") as out:
        out.write(",".join(reordered) + "\n")
        out.write("3.00,2.00,1.00,10,production,o,a,2026-01-01,x\n")
    typed = ingest_billing(read_billing_lines(spark, path, fmt="csv")).collect()
    assert typed[0]["connector"] == "a" and typed[0]["total_cost_usd"] == 3.0
    assert typed[0]["connector_cost_usd"] == 1.0 and typed[0]["rows_synced"] == 10


def test_model_sums_repeats_keeps_null_keys_and_conserves_volume(spark):
    rows = [
        ("2026-01-01", "a", "o", "p", "10", "1.10", "0.20", "1.30"),
        ("2026-01-01", "a", "o", "p", "10", "1.10", "0.20", "1.30"),
        ("2026-01-01", None, "o", "p", "5", "1.00", "0.00", "1.00"),
        ("2026-01-01", "A", "o", "p", "0", "1.00", "0.00", "1.00"),
        ("2026-01-01", "a ", None, None, None, None, None, None),
    ]
    daily = daily_cost_model(type_billing(_raw(spark, rows)))
    got = {(r["connector"], r["owner"]): r for r in daily.collect()}
    assert got[("a", "o")]["total_cost_usd"] == 2.6 and got[("a", "o")]["rows_synced"] == 20
    assert got[(None, "o")]["rows_synced"] == 5
    assert got[("A", "o")]["cost_per_million_rows_usd"] is None
    assert got[("a ", None)]["total_cost_usd"] is None
    assert daily.agg(F.sum("rows_synced")).first()[0] == 25


def test_billing_checks_reports_every_rule(spark):
    rows = [
        ("2026-01-01", "a", "o", "p", "0", "1", "1", "-2"),
        ("2026-01-01", "a", "o", "p", "0", "1", "1", "-2"),
        ("bad", None, None, "p", "1", "1", "1", None),
    ]
    row = billing_checks(_raw(spark, rows)).first()
    assert row["line_count"] == 3 and row["duplicate_line_count"] == 1
    assert row["negative_total_count"] == 2 and row["missing_total_count"] == 1
    assert row["invalid_date_count"] == 1 and row["missing_connector_count"] == 1
    assert row["zero_volume_count"] == 2 and row["is_valid"] is False
    assert row["first_error"] == "Costs must be non-negative" and row["missing_columns"] == ""
