"""Run a daily-model SQL text against billing exposed as ``raw_connector_costs``.

The SQL text is a parameter (by default the project's own
``daily_connector_cost.sql``), so teams can change the model without touching
code.  The billing rows are registered as a temporary view for the length of
the run only, and the text runs unchanged.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.model import DAILY_COST_MODEL_SQL

SOURCE_VIEW = "raw_connector_costs"
MODEL_SQL_PATH = Path(__file__).with_name("daily_connector_cost.sql")


def daily_model_sql() -> str:
    """The project's daily cost model SQL text."""
    return MODEL_SQL_PATH.read_text(encoding="utf-8")


def run_sql_model(billing: DataFrame, sql_text: str | None = None) -> DataFrame:
    """The result of ``sql_text`` over typed billing rows with a usage date.

    The view exists only while the text is analysed; the returned DataFrame
    keeps its resolved plan after the view is dropped.  An existing view of
    the same name is refused rather than replaced.
    """
    spark = billing.sparkSession
    text = daily_model_sql() if sql_text is None else sql_text
    if spark.catalog.tableExists(SOURCE_VIEW):
        raise ValueError(f"a table or view named {SOURCE_VIEW} already exists in this session")
    billing.where(F.col("usage_date").isNotNull()).createOrReplaceTempView(SOURCE_VIEW)
    try:
        return spark.sql(text)
    finally:
        spark.catalog.dropTempView(SOURCE_VIEW)


# DuckDB statement of what the model SQL returns; the same rules as the model.
SQL_MODEL_RUN_SQL = DAILY_COST_MODEL_SQL
