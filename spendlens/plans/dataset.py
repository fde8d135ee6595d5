"""Every query as a function of ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables (``billing_lines.parquet``,
``connector_catalog.parquet``, ...).  Each function loads what it needs and
composes the operators; nothing is collected to the driver except the
one-row validation check of :func:`billing_ingest`.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import (
    anomaly,
    catalog,
    chargeback,
    feedback,
    forecast,
    generate,
    history,
    incidents,
    lines,
    model,
    reporting,
    teams,
    triage,
)
from spendlens.plans import backfill, incremental, job, ledger, sql_model
from spendlens.session import checkpoint_dir
from spendlens.sources import billing as billing_source
from spendlens.sources import results, sinks
from spendlens.sources.billing import read_table, type_billing
from spendlens.sources.lineitem import lineitem_billing_view as _lineitem_view


def billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored billing lines, as delivered."""
    return read_table(spark, data_dir, "billing_lines")


def typed_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing lines typed by name, without the validation action."""
    return type_billing(billing_lines(spark, data_dir))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily cost model over every delivered line."""
    return model.daily_cost_model(typed_billing(spark, data_dir))


def shared_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily model written once as a table in the shared output folder.

    For queries that read the daily table more than once (a trailing-period
    anchor and the rows it filters, several KPI figures): the billing lines are
    scanned and aggregated once, and every use reads the small daily table.
    """
    out = f"{checkpoint_dir(spark).rstrip('/')}/shared-daily-{uuid.uuid4().hex}"
    sinks.write_table(daily(spark, data_dir), out)
    return sinks.read_written_table(spark, out)


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly scoring of the daily model with default parameters."""
    return anomaly.anomaly_scoring(daily(spark, data_dir))


# -- ingest and validation ---------------------------------------------------

def billing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_source.ingest_billing(billing_lines(spark, data_dir), validate=True)


def billing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_source.billing_checks(billing_lines(spark, data_dir))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_source.required_columns_check(billing_lines(spark, data_dir))


def lineitem_billing_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lineitem_view(
        read_table(spark, data_dir, "lineitem"),
        read_table(spark, data_dir, "supplier"),
        read_table(spark, data_dir, "nation"),
    )


# -- daily model ---------------------------------------------------------------

def daily_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the daily table ordered by date and connector and returns it as read back."""
    return model.ordered_daily(_published(model.ordered_daily(daily(spark, data_dir)), "daily_cost_model", data_dir))


def unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.unit_cost(daily(spark, data_dir))


def zero_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.zero_volume_days(daily(spark, data_dir))


# -- scoring -------------------------------------------------------------------

def anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir)


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.rolling_baseline(daily(spark, data_dir))


def lagged_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.lagged_residual(daily(spark, data_dir))


def rolling_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.rolling_mad(daily(spark, data_dir))


def robust_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.robust_score(daily(spark, data_dir))


def excess_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.excess_cost(daily(spark, data_dir))


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.anomaly_flags(scored(spark, data_dir))


def multi_environment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.multi_environment_scoring(daily(spark, data_dir))


def unit_cost_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.unit_cost_scoring(daily(spark, data_dir))


def seasonal_baseline_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.seasonal_baseline_scoring(daily(spark, data_dir))


def warmup_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.warmup_connectors(daily(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.threshold_sensitivity(scored(spark, data_dir))


# -- forecasting -----------------------------------------------------------------

def platform_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.platform_daily_cost(daily(spark, data_dir))


def forecast_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_lookback(forecast.platform_daily_cost(daily(spark, data_dir)))


def linear_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.linear_trend_fit(forecast_lookback(spark, data_dir))


def forecast_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_path(linear_trend_fit(spark, data_dir))


def daily_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_run_rate(forecast_lookback(spark, data_dir))


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.spend_forecast(daily(spark, data_dir))


def connector_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.connector_forecast(daily(spark, data_dir))


def owner_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.owner_forecast(daily(spark, data_dir))


# -- reporting -------------------------------------------------------------------

def latest_usage_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.latest_usage_date(daily(spark, data_dir))


def recent_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.recent_period_rows(shared_daily(spark, data_dir))


def trailing_30_day_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.trailing_30_day_spend(shared_daily(spark, data_dir))


def owner_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.owner_spend(shared_daily(spark, data_dir))


def top_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.top_owner(shared_daily(spark, data_dir))


def anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.anomaly_count(scored(spark, data_dir))


def identified_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.identified_excess(scored(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the summary as one JSON object and returns it as read back."""
    d = shared_daily(spark, data_dir)
    summary = reporting.kpi_summary(d, anomaly.anomaly_scoring(d))
    run = results.new_run(_output_dir(spark, "kpi_summary", None, data_dir))
    sinks.write_json_object(summary, run)
    results.finish_run(spark, run)
    return sinks.read_json_object(spark, run, summary.schema)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the card table for the dashboard and returns it as read back."""
    return _published(reporting.kpi_cards(kpi_summary(spark, data_dir)).coalesce(1), "kpi_cards", data_dir)


def cost_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the trend table for the dashboard and returns it as read back."""
    return _published(reporting.cost_trend_series(daily(spark, data_dir)).coalesce(1), "cost_trend_series", data_dir)


def trend_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.trend_range(daily(spark, data_dir))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the review queue for the dashboard and returns it as read back."""
    return _published(reporting.review_queue(scored(spark, data_dir)).coalesce(1), "review_queue", data_dir)


def connector_cost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.connector_cost_share(shared_daily(spark, data_dir))


def top_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    d = shared_daily(spark, data_dir)
    return reporting.top_connectors(d, anomaly.anomaly_scoring(d))


def monthly_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.monthly_cost_rollup(daily(spark, data_dir))


def owner_anomaly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.owner_anomaly_rollup(scored(spark, data_dir))


def connector_anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.connector_anomaly_history(scored(spark, data_dir))


def warehouse_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.warehouse_share(shared_daily(spark, data_dir))


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.week_over_week_change(shared_daily(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.weekday_profile(daily(spark, data_dir))


def owner_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.owner_daily_cost(daily(spark, data_dir))


def owner_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.owner_conflicts(daily(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.series_gaps(daily(spark, data_dir))


def weekday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.weekday_calendar(shared_daily(spark, data_dir))


# -- billing lines ---------------------------------------------------------------

def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.line_dedup(billing_lines(spark, data_dir))


def line_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.line_latest_version(billing_lines(spark, data_dir))


def daily_cost_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the current daily table and returns it as read back."""
    return _published(lines.daily_cost_current(billing_lines(spark, data_dir)), "daily_cost_current", data_dir)


def cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.cost_reconciliation(billing_lines(spark, data_dir))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.export_reconciliation(billing_lines(spark, data_dir), read_table(spark, data_dir, "export_batches"))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.late_line_report(billing_lines(spark, data_dir))


def resource_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.resource_cost_rollup(billing_lines(spark, data_dir))


def approx_line_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.approx_line_cost_quantiles(billing_lines(spark, data_dir))


def approx_distinct_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.approx_distinct_resources(billing_lines(spark, data_dir))


# -- catalog, teams and feedback -------------------------------------------------

def catalog_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_conformance(typed_billing(spark, data_dir), read_table(spark, data_dir, "connector_catalog"))


def budget_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.budget_status(daily(spark, data_dir), read_table(spark, data_dir, "connector_catalog"))


def budget_breach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.budget_breach_forecast(shared_daily(spark, data_dir), read_table(spark, data_dir, "connector_catalog"))


def team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = reporting.owner_spend(shared_daily(spark, data_dir)).select("owner", "total_cost_usd")
    return teams.team_rollup(spend, read_table(spark, data_dir, "owner_teams"))


def alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.alert_routing(anomaly_flags(spark, data_dir), read_table(spark, data_dir, "owner_teams"))


def feedback_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.feedback_latest(read_table(spark, data_dir, "anomaly_feedback"))


def feedback_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.feedback_precision(feedback_latest(spark, data_dir), scored(spark, data_dir))


# -- generation ------------------------------------------------------------------

def synthetic_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.synthetic_billing(read_table(spark, data_dir, "connector_catalog"))


def spike_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.spike_injection(read_table(spark, data_dir, "connector_catalog"))


# -- jobs with written outputs ---------------------------------------------------

def _output_dir(spark: SparkSession, name: str, output_dir: str | None, data_dir: str = "") -> str:
    """``output_dir`` when given, else a folder for this query and input under the
    session's checkpoint folder (shared storage on a cluster)."""
    if output_dir:
        return output_dir
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/outputs/{name}/{tag}"


def _published(table: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Write a result table to a folder of this run, make it the current one and read it back."""
    spark = table.sparkSession
    run = results.new_run(_output_dir(spark, name, None, data_dir))
    sinks.write_table(table, run)
    results.finish_run(spark, run)
    return sinks.read_written_table(spark, run)


def sql_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_model.run_sql_model(typed_billing(spark, data_dir))


def billing_spend_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The end-to-end run over ``billing_lines``; outputs go to ``output_dir``."""
    out = _output_dir(spark, "billing_spend_run", output_dir, data_dir)
    return job.run_billing_spend(spark, f"{data_dir.rstrip('/')}/billing_lines.parquet", out)


def anomaly_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the flagged rows as headered text and returns them as read back."""
    out = _output_dir(spark, "anomaly_export", output_dir, data_dir)
    exported = anomaly.anomaly_export(scored(spark, data_dir))
    run = results.new_run(out)
    sinks.write_csv(exported, run)
    results.finish_run(spark, run)
    back = sinks.read_csv_typed(spark, run, exported.schema)
    return back.orderBy("connector", "usage_date", "owner", "environment")


def bad_row_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes valid and quarantined lines to two folders and returns every line's verdict
    as read back from them (``is_valid=true`` and ``is_valid=false``).

    Each folder has its own pass over the lines, so that none are sorted by verdict."""
    run = results.new_run(_output_dir(spark, "bad_row_quarantine", output_dir, data_dir))
    checked = lines.with_verdict(billing_lines(spark, data_dir))
    for folder, part in (("true", F.col("is_valid")), ("false", ~F.col("is_valid"))):
        checked.where(part).drop("is_valid").write.parquet(f"{run}/is_valid={folder}")
    results.finish_run(spark, run)
    stored = spark.read.schema(checked.schema).parquet(run)
    return stored.select("line_id", "exported_at", "usage_date", "connector", "total_cost_usd", "is_valid", "reason")


def backfill_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stored table before the cutoff, merged with later deliveries; written under ``output_dir``."""
    run = results.new_run(_output_dir(spark, "backfill_merge", output_dir, data_dir))
    merged = backfill.backfill_merge(spark, billing_lines(spark, data_dir), run)
    results.finish_run(spark, run)
    return merged


def rescore_after_backfill(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    run = results.new_run(_output_dir(spark, "rescore_after_backfill", output_dir, data_dir))
    rescored = backfill.rescore_after_backfill(spark, billing_lines(spark, data_dir), run)
    results.finish_run(spark, run)
    return rescored


def incremental_daily_append(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load every listed export, each exactly once, into a stored daily table."""
    out = _output_dir(spark, "incremental_daily_append", output_dir, data_dir)
    return incremental.incremental_daily_append(
        spark, billing_lines(spark, data_dir), read_table(spark, data_dir, "export_batches"), out
    )


def anomaly_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn waste probability from reviewer verdicts; score unreviewed flagged days."""
    verdicts = feedback.feedback_latest(read_table(spark, data_dir, "anomaly_feedback"))
    return triage.anomaly_triage(scored(spark, data_dir), verdicts, read_table(spark, data_dir, "connector_catalog"))


def owner_handover_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.owner_handover_timeline(daily(spark, data_dir))


def anomaly_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.anomaly_alert_digest(alert_routing(spark, data_dir))


def connector_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.connector_budget_burn(daily(spark, data_dir), read_table(spark, data_dir, "connector_catalog"))


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.reviewer_agreement(read_table(spark, data_dir, "anomaly_feedback"))


def connector_unit_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.connector_unit_price_drift(daily(spark, data_dir))


def anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which resources drove each flagged day's extra cost."""
    d = shared_daily(spark, data_dir)
    billing = type_billing(billing_lines(spark, data_dir), "resource")
    return history.anomaly_drivers(billing, d, anomaly.anomaly_flags(anomaly.anomaly_scoring(d)))


def cost_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.cost_level_shifts(daily(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.forecast_backtest(shared_daily(spark, data_dir))


def export_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.export_lag_profile(billing_lines(spark, data_dir))


def month_end_chargeback(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Books all deliveries in a ledger (a new one unless ``ledger_dir`` names it) and returns its charges."""
    root = ledger_dir or results.new_run(_output_dir(spark, "month_end_chargeback", None, data_dir))
    booked = ledger.book_charges(spark, billing_lines(spark, data_dir), read_table(spark, data_dir, "owner_teams"), root)
    return booked.select("booking_month", "usage_month", "cost_center", "amount_usd")


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.anomaly_incidents(anomaly_flags(spark, data_dir), read_table(spark, data_dir, "anomaly_feedback"))


def spike_recovery_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.spike_recovery_test(daily(spark, data_dir))


def monthly_cost_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_cost_bridge(type_billing(lines.line_latest_version(billing_lines(spark, data_dir), lines.MODEL_LINE_COLUMNS)))


def unowned_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges of every month by team; stops on invalid billing lines."""
    current = lines.line_latest_version(billing_lines(spark, data_dir), lines.MODEL_LINE_COLUMNS)
    return chargeback.unowned_cost_allocation(billing_source.ingest_billing(current), read_table(spark, data_dir, "owner_teams"))
