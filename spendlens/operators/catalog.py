"""Billing checked against the connector catalog: conformance and budgets.

The catalog has one row per connector, so its size grows with the number of
connectors, not with billing volume.  Joins against it are left to the
planner: adaptive execution turns them into broadcast joins when the
measured catalog is small and keeps a shuffle join otherwise.  Billing is
pre-aggregated to (connector, owner, date) counts before any join, so the
join input is bounded by the daily grain, not the line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.rounding import cents, from_cents
from spendlens.operators.forecast import CONNECTOR_FORECAST_SQL, connector_forecast
from spendlens.operators.model import DAILY_COST_MODEL_SQL
from spendlens.sources.billing import BILLING_INGEST_SQL


def _norm(col: str):
    return F.lower(F.trim(F.col(col)))


def catalog_conformance(billing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per billed connector text: catalog membership, likely match, owner and date conformance.

    ``billing`` holds typed billing rows.  ``catalog_match`` is the smallest
    catalog name equal after trimming and lower-casing.
    """
    counts = (
        billing.where(F.col("connector").isNotNull())
        .groupBy("connector", "owner", "usage_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_key", _norm("connector"))
    )
    # One pass over the catalog: per normalised name, the smallest matching
    # catalog entry with its details, and every exact name sharing that key
    # (an exact match always shares the normalised key).
    resolved = catalog.groupBy(_norm("connector").alias("_key")).agg(
        F.min(F.struct(
            F.col("connector").alias("catalog_match"),
            F.col("owner").alias("_cat_owner"),
            "created_date",
            "retired_date",
        )).alias("_best"),
        F.collect_set("connector").alias("_names"),
    ).select("_key", "_best.*", "_names")
    joined = counts.join(resolved, "_key", "left").withColumn(
        "in_catalog", F.coalesce(F.array_contains("_names", F.col("connector")), F.lit(False))
    )
    owner_off = F.col("owner").isNotNull() & F.col("catalog_match").isNotNull() & (F.col("owner") != F.col("_cat_owner"))
    day = F.col("usage_date")
    outside = (
        day.isNotNull()
        & F.col("catalog_match").isNotNull()
        & ((day < F.col("created_date")) | (F.col("retired_date").isNotNull() & (day >= F.col("retired_date"))))
    )
    return joined.groupBy("connector").agg(
        F.sum("_n").alias("line_count"),
        F.coalesce(F.max("in_catalog"), F.lit(False)).alias("in_catalog"),
        F.max("catalog_match").alias("catalog_match"),
        F.coalesce(F.sum(F.when(owner_off, F.col("_n"))), F.lit(0)).cast("long").alias("owner_mismatch_lines"),
        F.coalesce(F.sum(F.when(outside, F.col("_n"))), F.lit(0)).cast("long").alias("outside_active_lines"),
    )


def budget_status(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly spend of each budgeted connector against its monthly budget."""
    budgets = catalog.where(F.col("monthly_budget_usd").isNotNull()).select("connector", "monthly_budget_usd")
    monthly = (
        daily.join(budgets, "connector")
        .groupBy("connector", F.trunc("usage_date", "month").alias("month"))
        .agg(
            from_cents(F.coalesce(F.sum(cents("total_cost_usd")), F.lit(0))).alias("spend_usd"),
            F.first("monthly_budget_usd").alias("monthly_budget_usd"),
        )
    )
    budget = F.col("monthly_budget_usd")
    return monthly.select(
        "connector",
        "month",
        "spend_usd",
        "monthly_budget_usd",
        F.try_divide(F.col("spend_usd"), F.nullif(budget, F.lit(0.0))).alias("utilisation"),
        (F.col("spend_usd") > budget).alias("over_budget"),
    )


def budget_breach_forecast(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Projected month-end spend of each budgeted connector for the latest month."""
    latest = daily.agg(F.max("usage_date")).scalar()
    month = F.trunc(latest, "month")
    budgets = catalog.where(F.col("monthly_budget_usd").isNotNull()).select(
        "connector", "monthly_budget_usd", latest.alias("_latest"), month.alias("month")
    )
    in_month = (
        daily.where((F.col("usage_date") >= month) & (F.col("usage_date") <= latest))
        .groupBy("connector")
        .agg(from_cents(F.sum(cents("total_cost_usd"))).alias("_mtd"))
    )
    rates = connector_forecast(daily).select("connector", F.col("current_daily_run_rate_usd").alias("_rate"))
    joined = budgets.join(in_month, "connector", "left").join(rates, "connector", "left")
    mtd = F.coalesce(F.col("_mtd"), F.lit(0.0))
    rate = F.coalesce(F.col("_rate"), F.lit(0.0))
    remaining = F.datediff(F.last_day("_latest"), F.col("_latest")).cast("int")
    projected = mtd + rate * remaining
    return joined.select(
        "connector",
        "month",
        mtd.alias("month_to_date_usd"),
        rate.alias("run_rate_usd"),
        remaining.alias("remaining_days"),
        projected.alias("projected_usd"),
        "monthly_budget_usd",
        (projected > F.col("monthly_budget_usd")).alias("breach"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same rules.

CATALOG_CONFORMANCE_SQL = f"""
WITH b AS (SELECT * FROM ({BILLING_INGEST_SQL}) AS t WHERE connector IS NOT NULL),
m AS (
    SELECT lower(trim(connector)) AS k, min(connector) AS catalog_match FROM connector_catalog
    GROUP BY lower(trim(connector))
),
c AS (SELECT m.k, m.catalog_match, cc.owner AS cat_owner, cc.created_date, cc.retired_date
      FROM m JOIN connector_catalog AS cc ON cc.connector = m.catalog_match)
SELECT b.connector, count(*) AS line_count,
       bool_or(b.connector IN (SELECT connector FROM connector_catalog)) AS in_catalog,
       max(c.catalog_match) AS catalog_match,
       count(*) FILTER (WHERE b.owner IS NOT NULL AND c.catalog_match IS NOT NULL AND b.owner <> c.cat_owner)
           AS owner_mismatch_lines,
       count(*) FILTER (WHERE b.usage_date IS NOT NULL AND c.catalog_match IS NOT NULL
                        AND (b.usage_date < c.created_date
                             OR (c.retired_date IS NOT NULL AND b.usage_date >= c.retired_date)))
           AS outside_active_lines
FROM b LEFT JOIN c ON lower(trim(b.connector)) = c.k
GROUP BY b.connector
"""

BUDGET_STATUS_SQL = f"""
SELECT d.connector, CAST(date_trunc('month', d.usage_date) AS DATE) AS month,
       coalesce(sum(d.total_cost_usd), 0.0) AS spend_usd, any_value(c.monthly_budget_usd) AS monthly_budget_usd,
       coalesce(sum(d.total_cost_usd), 0.0) / nullif(any_value(c.monthly_budget_usd), 0) AS utilisation,
       coalesce(sum(d.total_cost_usd), 0.0) > any_value(c.monthly_budget_usd) AS over_budget
FROM ({DAILY_COST_MODEL_SQL}) AS d JOIN connector_catalog AS c ON c.connector = d.connector
WHERE c.monthly_budget_usd IS NOT NULL
GROUP BY d.connector, CAST(date_trunc('month', d.usage_date) AS DATE)
"""

BUDGET_BREACH_FORECAST_SQL = f"""
WITH d AS ({DAILY_COST_MODEL_SQL}),
a AS (SELECT max(usage_date) AS latest, CAST(date_trunc('month', max(usage_date)) AS DATE) AS month FROM d),
mtd AS (
    SELECT connector, sum(total_cost_usd) AS mtd FROM d, a
    WHERE usage_date >= a.month AND usage_date <= a.latest GROUP BY connector
),
f AS ({CONNECTOR_FORECAST_SQL})
SELECT c.connector, a.month, coalesce(mtd.mtd, 0.0) AS month_to_date_usd,
       coalesce(f.current_daily_run_rate_usd, 0.0) AS run_rate_usd,
       CAST(last_day(a.latest) - a.latest AS INTEGER) AS remaining_days,
       coalesce(mtd.mtd, 0.0) + coalesce(f.current_daily_run_rate_usd, 0.0) * (last_day(a.latest) - a.latest)
           AS projected_usd,
       c.monthly_budget_usd,
       coalesce(mtd.mtd, 0.0) + coalesce(f.current_daily_run_rate_usd, 0.0) * (last_day(a.latest) - a.latest)
           > c.monthly_budget_usd AS breach
FROM connector_catalog AS c CROSS JOIN a
LEFT JOIN mtd ON mtd.connector = c.connector
LEFT JOIN f ON f.connector = c.connector
WHERE c.monthly_budget_usd IS NOT NULL
"""


def connector_budget_burn(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily month-to-date spend of each budgeted connector against a straight-line
    budget path (budget x day of month / days in month), to warn before month end.

    One row per budgeted connector and billed date; the running sum is a
    window per (connector, month), so each partition holds one month of one
    connector.
    """
    budgets = catalog.where(F.col("monthly_budget_usd").isNotNull()).select("connector", "monthly_budget_usd")
    per_day = (
        daily.join(budgets, "connector")
        .groupBy("connector", "usage_date")
        .agg(
            F.coalesce(F.sum(cents("total_cost_usd")), F.lit(0)).alias("_cents"),
            F.first("monthly_budget_usd").alias("monthly_budget_usd"),
        )
        .withColumn("month", F.trunc("usage_date", "month"))
    )
    running = Window.partitionBy("connector", "month").orderBy("usage_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    days_in_month = F.dayofmonth(F.last_day("usage_date"))
    path = F.col("monthly_budget_usd") * F.dayofmonth("usage_date") / days_in_month
    burned = per_day.select(
        "connector",
        "month",
        "usage_date",
        from_cents("_cents").alias("spend_usd"),
        from_cents(F.sum("_cents").over(running)).alias("month_to_date_usd"),
        path.alias("budget_path_usd"),
        "monthly_budget_usd",
    )
    return burned.withColumn("over_path", F.col("month_to_date_usd") > F.col("budget_path_usd"))


CONNECTOR_BUDGET_BURN_SQL = f"""
WITH per_day AS (
    SELECT d.connector, d.usage_date, coalesce(sum(d.total_cost_usd), 0.0) AS spend_usd,
           any_value(c.monthly_budget_usd) AS monthly_budget_usd
    FROM ({DAILY_COST_MODEL_SQL}) AS d JOIN connector_catalog AS c ON c.connector = d.connector
    WHERE c.monthly_budget_usd IS NOT NULL
    GROUP BY d.connector, d.usage_date
)
SELECT connector, CAST(date_trunc('month', usage_date) AS DATE) AS month, usage_date, spend_usd,
       sum(spend_usd) OVER (PARTITION BY connector, date_trunc('month', usage_date) ORDER BY usage_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date_usd,
       monthly_budget_usd * dayofmonth(usage_date) / dayofmonth(last_day(usage_date)) AS budget_path_usd,
       monthly_budget_usd,
       sum(spend_usd) OVER (PARTITION BY connector, date_trunc('month', usage_date) ORDER BY usage_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           > monthly_budget_usd * dayofmonth(usage_date) / dayofmonth(last_day(usage_date)) AS over_path
FROM per_day
"""
