"""Jobs with written outputs: validation before writes, reruns, crash safety."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spendlens.operators import reporting
from spendlens.operators.lines import exported_before
from spendlens.plans import backfill, sql_model
from spendlens.sources.billing import read_table, type_billing


def _digest(folder: str) -> str:
    h = hashlib.sha256()
    for root, _, files in sorted(os.walk(folder)):
        for name in sorted(files):
            if name.endswith((".parquet", ".csv", ".json")):
                with open(os.path.join(root, name), "rb") as fh:
                    h.update(fh.read())
    return h.hexdigest()


def test_sql_text_is_a_parameter(spark, sf_small):
    billing = type_billing(read_table(spark, sf_small, "billing_lines"))
    other = "SELECT connector, count(*) AS n FROM raw_connector_costs GROUP BY connector"
    counted = sql_model.run_sql_model(billing, other)
    assert counted.columns == ["connector", "n"]
    assert counted.agg(F.sum("n")).first()[0] == billing.where("usage_date is not null").count()
    assert not spark.catalog.tableExists(sql_model.SOURCE_VIEW)


def test_backfill_is_idempotent_and_touches_only_its_keys(spark, sf_small):
    lines = read_table(spark, sf_small, "billing_lines")
    out = tempfile.mkdtemp()
    merged = backfill.backfill_merge(spark, lines, out).cache()
    stored = _digest(f"{out}/stored")
    keys = ["usage_date", "connector", "owner", "environment"]
    changes = spark.read.parquet(f"{out}/changes")
    touched = backfill.touched_keys(lines.where(exported_before(backfill.BACKFILL_CUTOFF)),
                                    lines.where(~exported_before(backfill.BACKFILL_CUTOFF)))
    assert 0 < changes.count() == touched.count() < merged.count()
    again = backfill.apply_backfill(spark, lines, out)
    assert again.orderBy(*keys).collect() == merged.orderBy(*keys).collect()
    assert _digest(f"{out}/stored") == stored
    # the batch once more, on the table that already holds it
    cols = [c for c in merged.columns if c != "changed"]
    second = tempfile.mkdtemp()
    merged.select(*cols).write.parquet(f"{second}/stored")
    twice = backfill.apply_backfill(spark, lines, second)
    assert twice.where("changed").count() == 0
    assert twice.select(*cols).orderBy(*keys).collect() == merged.select(*cols).orderBy(*keys).collect()


def test_dashboard_labels(spark):
    rows = [("2026-07-31", 26046.77, 4, 700.74, "marketing", 868.23, 26649.74, 0.67)]
    schema = ("latest_date string, last_30_day_cost_usd double, anomaly_count bigint, "
              "identified_excess_cost_usd double, highest_cost_owner string, current_daily_run_rate_usd double, "
              "next_30_day_forecast_usd double, daily_trend_usd double")
    summary = spark.createDataFrame(rows, schema).withColumn("latest_date", F.to_date("latest_date"))
    cards = reporting.kpi_cards(summary).orderBy("card_order").collect()
    assert [c["value_label"] for c in cards] == ["$26,047", "$26,650", "4", "$701"]
    assert [c["card_label"] for c in cards] == ["30-day cost", "30-day forecast", "Cost anomalies",
                                                "Excess cost found"]


def test_empty_export_keeps_its_header(spark):
    from spendlens.sources import sinks

    empty = spark.createDataFrame([], "usage_date date, owner string, total_cost_usd double")
    out = tempfile.mkdtemp() + "/anomalies"
    sinks.write_csv(empty, out)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    with open(os.path.join(out, parts[0])) as fh:
        assert fh.read() == "usage_date,owner,total_cost_usd\n"
    assert sinks.read_csv_typed(spark, out, empty.schema).count() == 0
