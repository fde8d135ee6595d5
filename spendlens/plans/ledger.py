"""The ledger of month-end charges, kept over many loads of deliveries.

Every load writes the whole ledger anew, by booking month, as a run of its own;
it is small, as it has one row for each pair of months and cost centre.  Months
that were closed are taken over from the ledger before as they stand, and only
the others are worked out from the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import utc_date
from spendlens.operators.chargeback import CLOSING_DAY, last_regular_day, month_end_charges
from spendlens.sources import results

LEDGER_SCHEMA = "usage_month date, cost_center string, amount_usd double, closed boolean, booking_month date"


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The current ledger; ``closed`` marks booking months that no later load changes."""
    current = results.current_run(spark, ledger_dir)
    if current is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(current)


def book_charges(
    spark: SparkSession, lines: DataFrame, teams: DataFrame, ledger_dir: str, closing_day: int = CLOSING_DAY
) -> DataFrame:
    """Bring the ledger up to the latest delivery in ``lines`` and return it.

    ``lines`` holds all deliveries so far; they load in the order of
    ``exported_at``.  A booking month closes with the first delivery after its
    closing day, from when on later changes to teams do not move its charges
    either.
    """
    before = read_ledger(spark, ledger_dir)
    closed = before.where("closed")
    latest = lines.agg(F.max(utc_date("exported_at")).alias("latest"))
    fresh = month_end_charges(lines, teams, closing_day).join(
        closed.select("booking_month").distinct(), "booking_month", "left_anti"
    )
    fresh = fresh.withColumn("closed", last_regular_day("booking_month", closing_day) < latest.scalar())
    run = results.new_run(ledger_dir)
    columns = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]
    closed.select(*columns).unionByName(fresh.select(*columns)).repartition("booking_month").write.partitionBy("booking_month").parquet(run)
    results.finish_run(spark, run)
    return read_ledger(spark, ledger_dir)
