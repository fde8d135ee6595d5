"""Text, numbers and late files keep their meaning on the way in and out."""

from __future__ import annotations

import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from spendlens.functions.dates import strict_iso_date
from spendlens.plans import dataset
from spendlens.sources import billing, sinks


def test_written_text_keeps_spaces_null_and_empty(spark, tmp_out):
    draw = random.Random(4)
    made_up = ["".join(draw.choices('\\\\"N,\r\n é', k=draw.randint(1, 8))) for _ in range(300)]
    plain = [" padded ", "", None, 'quote " and, comma', "two\twords", "line\nbreak", "\r\n", "\\N", "\\\\N", "N", "\\"]
    rows = [(text,) for text in [*plain, *made_up]]
    df = spark.createDataFrame(rows, "owner string")
    sinks.write_csv(df, f"{tmp_out}/t")
    back = sinks.read_csv_typed(spark, f"{tmp_out}/t", df.schema).collect()
    assert sorted(map(str, back)) == sorted(map(str, df.collect()))


def test_date_with_a_trailing_newline_is_no_date(spark):
    df = spark.createDataFrame([("2026-03-05",), ("2026-03-05\n",)], "d string")
    assert [r[0] is None for r in df.select(strict_iso_date("d")).collect()] == [False, True]


def test_whole_volumes_may_be_written_with_decimals(spark):
    df = spark.createDataFrame([("10.0",), ("10",), ("10.5",), ("",), (None,), ("9007199254740993",)], "rows_synced string")
    assert [r[0] for r in billing.type_billing(df).collect()] == [10, 10, None, None, None, 9007199254740993]


def test_infinite_costs_are_rejected(spark, sf_small):
    typed = dataset.typed_billing(spark, sf_small).limit(3).withColumn("total_cost_usd", F.lit(float("inf")))
    with pytest.raises(ValueError, match="finite"):
        billing.require_valid(typed)


WRITTEN = ("daily_cost_model", "kpi_summary", "kpi_cards", "cost_trend_series", "review_queue", "daily_cost_current",
           "anomaly_export", "bad_row_quarantine", "backfill_merge", "rescore_after_backfill", "billing_spend_run")


@pytest.mark.parametrize("name", WRITTEN)
def test_a_result_still_reads_after_a_rerun(spark, sf_small, name):
    query = getattr(dataset, name)
    first = query(spark, sf_small)
    again = query(spark, sf_small)
    assert first.inputFiles() and not set(first.inputFiles()) & set(again.inputFiles())
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
