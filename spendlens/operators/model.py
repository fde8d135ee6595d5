"""The daily cost model: billing lines summed per usage date, connector, owner
and environment, with cost per million rows synced.

Costs are summed as whole cents in longs, so totals are exact and do not
depend on partitioning or row order; a sum is then rounded to cents half away
from zero, which on whole cents is the identity.  The aggregation is partial
(map-side) before the shuffle on the four keys, so a connector that carries a
large share of all lines still arrives at the reducers as one row per key and
map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.rounding import cents, from_cents, round_half_up
from spendlens.sources.billing import (
    BILLING_INGEST_SQL,
    REQUIRED_COLUMNS,
    missing_columns,
    missing_columns_message,
)

DAILY_KEYS = ("usage_date", "connector", "owner", "environment")
DAILY_COLUMNS = DAILY_KEYS + (
    "rows_synced",
    "connector_cost_usd",
    "warehouse_cost_usd",
    "total_cost_usd",
    "cost_per_million_rows_usd",
)


def daily_cost_model(billing: DataFrame) -> DataFrame:
    """One row per distinct (usage_date, connector, owner, environment).

    ``billing`` holds typed billing rows (see ``type_billing``); lines without
    a usage date are left out.  NULL keys form their own groups and text
    compares exactly.  An all-NULL cost sum stays NULL.  The unit cost is the
    unrounded total sum over the volume sum, times one million, to 2 dp, and
    NULL when either sum is NULL or the volume is 0.
    """
    missing = missing_columns(billing.columns, REQUIRED_COLUMNS + ("environment",))
    if missing:
        raise ValueError(missing_columns_message(missing))
    sums = (
        billing.where(F.col("usage_date").isNotNull())
        .groupBy(*DAILY_KEYS)
        .agg(
            F.sum("rows_synced").alias("rows_synced"),
            F.sum(cents("connector_cost_usd")).alias("_connector_cents"),
            F.sum(cents("warehouse_cost_usd")).alias("_warehouse_cents"),
            F.sum(cents("total_cost_usd")).alias("_total_cents"),
        )
    )
    total = from_cents("_total_cents")
    per_million = F.try_divide(total, F.nullif(F.col("rows_synced"), F.lit(0))) * 1000000.0
    return sums.select(
        *DAILY_KEYS,
        "rows_synced",
        round_half_up(from_cents("_connector_cents")).alias("connector_cost_usd"),
        round_half_up(from_cents("_warehouse_cents")).alias("warehouse_cost_usd"),
        round_half_up(total).alias("total_cost_usd"),
        round_half_up(per_million).alias("cost_per_million_rows_usd"),
    )


def ordered_daily(daily: DataFrame) -> DataFrame:
    """The model's published order: by usage date, then connector."""
    return daily.orderBy("usage_date", "connector", "owner", "environment")


def unit_cost(daily: DataFrame) -> DataFrame:
    """Cost per million rows synced for each daily row (a ratio of sums)."""
    return daily.select(*DAILY_KEYS, "rows_synced", "total_cost_usd", "cost_per_million_rows_usd")


def zero_volume_days(daily: DataFrame) -> DataFrame:
    """Daily rows whose unit cost is undefined, with the reason."""
    reason = (
        F.when(F.col("total_cost_usd").isNull(), F.lit("missing_total"))
        .when(F.col("rows_synced").isNull(), F.lit("missing_volume"))
        .otherwise(F.lit("zero_volume"))
    )
    return daily.where(F.col("cost_per_million_rows_usd").isNull()).select(
        *DAILY_KEYS, "rows_synced", "total_cost_usd", reason.alias("reason")
    )


# The daily model as DuckDB SQL over ``billing_lines``, summing exact decimal
# cents; an independent statement of the model used in tests.
DAILY_COST_MODEL_SQL = f"""
SELECT usage_date, connector, owner, environment,
       SUM(rows_synced) AS rows_synced,
       CAST(ROUND(SUM(CAST(connector_cost_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS connector_cost_usd,
       CAST(ROUND(SUM(CAST(warehouse_cost_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS warehouse_cost_usd,
       CAST(ROUND(SUM(CAST(total_cost_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_cost_usd,
       ROUND(CAST(SUM(CAST(total_cost_usd AS DECIMAL(18, 2))) AS DOUBLE)
             / NULLIF(SUM(rows_synced), 0) * 1000000, 2) AS cost_per_million_rows_usd
FROM ({BILLING_INGEST_SQL}) AS typed
WHERE usage_date IS NOT NULL
GROUP BY usage_date, connector, owner, environment
"""

UNIT_COST_SQL = f"""
SELECT usage_date, connector, owner, environment, rows_synced, total_cost_usd, cost_per_million_rows_usd
FROM ({DAILY_COST_MODEL_SQL}) AS daily
"""

ZERO_VOLUME_DAYS_SQL = f"""
SELECT usage_date, connector, owner, environment, rows_synced, total_cost_usd,
       CASE WHEN total_cost_usd IS NULL THEN 'missing_total'
            WHEN rows_synced IS NULL THEN 'missing_volume'
            ELSE 'zero_volume' END AS reason
FROM ({DAILY_COST_MODEL_SQL}) AS daily
WHERE cost_per_million_rows_usd IS NULL
"""
