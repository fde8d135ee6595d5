"""Trailing-period spend, owner allocation, KPI summary and dashboard tables.

Trailing periods are anchored on the latest usage date in the data, never on
the clock.  That date is a scalar subquery (one value, computed once and
shipped to every task), so the period filter stays a narrow map-side
predicate with no join.
Money sums run over whole cents and are exact; published figures use ``r2``.
Orderings that are published (ranks, top lists) break ties on names so the
output does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.rounding import cents, from_cents, money_label, r2, score_label
from spendlens.operators.anomaly import SCORED_FRAME_SQL
from spendlens.operators.forecast import SPEND_FORECAST_SQL, platform_daily_cost, spend_forecast
from spendlens.operators.model import DAILY_COLUMNS, DAILY_COST_MODEL_SQL, DAILY_KEYS
from spendlens.session import checkpoint_dir

PERIOD_DAYS = 30
TREND_DATES = 90
QUEUE_SIZE = 8
TOP_CONNECTORS = 10


def _cent_sum(col: str, zero_if_empty: bool = True):
    s = F.sum(cents(col))
    return from_cents(F.coalesce(s, F.lit(0)) if zero_if_empty else s)


def latest_date(daily: DataFrame) -> DataFrame:
    """One row with the greatest usage date, ``latest_date``."""
    return daily.agg(F.max("usage_date").alias("latest_date"))


def latest_usage_date(daily: DataFrame) -> DataFrame:
    """Latest and earliest usage date and the number of distinct dates."""
    return daily.agg(
        F.max("usage_date").alias("latest_date"),
        F.min("usage_date").alias("earliest_date"),
        F.count_distinct("usage_date").alias("date_count"),
    )


def latest_value(daily: DataFrame):
    """The latest usage date as a scalar-subquery column."""
    return latest_date(daily).scalar()


def period_start(daily: DataFrame, period_days: int = PERIOD_DAYS):
    """First day of the trailing period, as a scalar-subquery column."""
    return F.date_sub(latest_value(daily), period_days - 1)


def recent_period_rows(daily: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Daily rows in the trailing ``period_days`` calendar days ending on the latest date."""
    return daily.where(F.col("usage_date") >= period_start(daily, period_days)).select(*DAILY_COLUMNS)


def trailing_30_day_spend(daily: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Platform spend over the trailing period, with its first and last day."""
    period = latest_date(daily).select(
        F.date_sub("latest_date", period_days - 1).alias("period_start"),
        F.col("latest_date").alias("period_end"),
    )
    spend = recent_period_rows(daily, period_days).agg(r2(_cent_sum("total_cost_usd")))
    return period.select("*", spend.scalar().alias("last_30_day_cost_usd"))


def _with_spend_ranks(totals: DataFrame, name: str) -> DataFrame:
    """Add ``spend_rank``, ``share`` and ``cumulative_share`` to one row per ``name``.

    Rows are ordered by total descending, then name.  They are split into ranges
    of that order and stored, so each range is ranked on its own and continues
    from the counts and sums of the ranges before it; only those are brought
    together, one row for each range.
    """
    order = [F.col("total_cost_usd").desc(), F.col(name).asc_nulls_last()]
    checkpoint_dir(totals.sparkSession)
    placed = totals.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(cents("total_cost_usd")).alias("_spent"))
    ranges = ranges.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_spent").over(before), F.lit(0)).alias("_spent_before"),
        F.nullif(F.sum("_spent").over(Window.partitionBy()), F.lit(0)).alias("_all"),
    )
    own = Window.partitionBy("_range").orderBy(*order)
    running = F.sum(cents("total_cost_usd")).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.join(ranges, "_range").select(
        *totals.columns,
        (F.col("_n_before") + F.row_number().over(own)).cast("int").alias("spend_rank"),
        F.try_divide(cents("total_cost_usd"), "_all").alias("share"),
        F.try_divide(F.col("_spent_before") + running, "_all").alias("cumulative_share"),
    )


def owner_spend(daily: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Trailing-period spend per owner, largest first, with rank and share."""
    per_owner = (
        recent_period_rows(daily, period_days)
        .where(F.col("owner").isNotNull())
        .groupBy("owner")
        .agg(_cent_sum("total_cost_usd").alias("total_cost_usd"))
    )
    return _with_spend_ranks(per_owner, "owner").select("owner", "total_cost_usd", "spend_rank", "share")


def _top_owner(daily: DataFrame, period_days: int) -> DataFrame:
    per_owner = (
        recent_period_rows(daily, period_days)
        .where(F.col("owner").isNotNull())
        .groupBy("owner")
        .agg(_cent_sum("total_cost_usd").alias("total_cost_usd"))
    )
    # Largest total first, then the smallest name: the minimum of (-total, owner).
    best = F.min(F.struct((-F.col("total_cost_usd")).alias("neg"), F.col("owner").alias("owner")))
    return per_owner.agg(best.alias("_best")).select(
        F.col("_best.owner").alias("highest_cost_owner"),
        (-F.col("_best.neg") + F.lit(0.0)).alias("total_cost_usd"),
    )


def top_owner(daily: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """The owner with the highest trailing-period spend; one row, NULL if none."""
    return _top_owner(daily, period_days)


def anomaly_count(scored: DataFrame) -> DataFrame:
    """Flagged rows over all history."""
    return scored.agg(F.count_if("is_anomaly").alias("anomaly_count"))


def identified_excess(scored: DataFrame) -> DataFrame:
    """Sum of the rounded excess of flagged rows, all history; 0 if none."""
    flagged_cents = F.sum(F.when(F.col("is_anomaly"), cents("excess_cost_usd")))
    return scored.agg(r2(from_cents(F.coalesce(flagged_cents, F.lit(0)))).alias("identified_excess_cost_usd"))


def kpi_summary(daily: DataFrame, scored: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """The one-row KPI summary: the forecast row with the other figures as scalar subqueries."""
    recent = recent_period_rows(daily, period_days).agg(r2(_cent_sum("total_cost_usd")))
    flagged_cents = F.sum(F.when(F.col("is_anomaly"), cents("excess_cost_usd")))
    # Both flag figures come from one pass over the scored rows.
    flags = scored.agg(F.struct(
        F.count_if("is_anomaly").alias("n"),
        r2(from_cents(F.coalesce(flagged_cents, F.lit(0)))).alias("excess"),
    )).scalar()
    owner = _top_owner(daily, period_days).select("highest_cost_owner")
    return spend_forecast(daily).select(
        latest_value(daily).alias("latest_date"),
        recent.scalar().alias("last_30_day_cost_usd"),
        flags.getField("n").alias("anomaly_count"),
        flags.getField("excess").alias("identified_excess_cost_usd"),
        owner.scalar().alias("highest_cost_owner"),
        "current_daily_run_rate_usd",
        "next_30_day_forecast_usd",
        "daily_trend_usd",
    )


def kpi_cards(summary: DataFrame) -> DataFrame:
    """The dashboard's four KPI cards with display labels."""
    def card(order: int, label: str, value, text):
        return F.struct(
            F.lit(order).alias("card_order"),
            F.lit(label).alias("card_label"),
            value.cast("double").alias("value_usd"),
            text.alias("value_label"),
            F.col("latest_date").alias("badge_date"),
        )

    cards = F.array(
        card(1, "30-day cost", F.col("last_30_day_cost_usd"), money_label("last_30_day_cost_usd")),
        card(2, "30-day forecast", F.col("next_30_day_forecast_usd"), money_label("next_30_day_forecast_usd")),
        card(3, "Cost anomalies", F.col("anomaly_count"), F.col("anomaly_count").cast("string")),
        card(4, "Excess cost found", F.col("identified_excess_cost_usd"), money_label("identified_excess_cost_usd")),
    )
    return summary.select(F.inline(cards))


def _trend_window(daily: DataFrame, dates: int) -> DataFrame:
    return platform_daily_cost(daily).select("usage_date", "total_cost_usd").orderBy(
        F.col("usage_date").desc()
    ).limit(dates)


def cost_trend_series(daily: DataFrame, dates: int = TREND_DATES) -> DataFrame:
    """The latest ``dates`` platform totals with position, range and scaled height."""
    kept = _trend_window(daily, dates)
    everything = Window.partitionBy()
    ordered = Window.orderBy("usage_date")
    framed = kept.select(
        "usage_date",
        (F.row_number().over(ordered) - 1).cast("int").alias("position"),
        F.count(F.lit(1)).over(everything).alias("_n"),
        "total_cost_usd",
        F.min("total_cost_usd").over(everything).alias("low_usd"),
        F.max("total_cost_usd").over(everything).alias("high_usd"),
    )
    return framed.select(
        "usage_date",
        "position",
        (F.col("position") / F.greatest(F.col("_n") - 1, F.lit(1))).cast("double").alias("x_fraction"),
        "total_cost_usd",
        "low_usd",
        "high_usd",
        ((F.col("high_usd") - F.col("total_cost_usd"))
         / F.greatest(F.col("high_usd") - F.col("low_usd"), F.lit(1.0))).alias("depth_fraction"),
    )


def trend_range(daily: DataFrame, dates: int = TREND_DATES) -> DataFrame:
    """Lowest and highest platform total over the trend window, with labels."""
    stats = _trend_window(daily, dates).agg(
        F.min("total_cost_usd").alias("low_usd"),
        F.max("total_cost_usd").alias("high_usd"),
        F.count(F.lit(1)).cast("int").alias("date_count"),
    )
    return stats.select(
        "low_usd",
        "high_usd",
        "date_count",
        F.concat(F.lit("Low "), money_label("low_usd")).alias("low_label"),
        F.concat(F.lit("High "), money_label("high_usd")).alias("high_label"),
    )


def review_queue(scored: DataFrame, size: int = QUEUE_SIZE) -> DataFrame:
    """The flagged rows with the largest excess, in review order, with labels."""
    order = [
        F.col("excess_cost_usd").desc(),
        F.col("usage_date").asc_nulls_first(),
        F.col("connector").asc_nulls_first(),
        F.col("owner").asc_nulls_first(),
        F.col("environment").asc_nulls_first(),
    ]
    top = scored.where("is_anomaly").orderBy(*order).limit(size)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("queue_rank"),
        "usage_date",
        "connector",
        "total_cost_usd",
        "anomaly_score",
        "excess_cost_usd",
        money_label("total_cost_usd").alias("cost_label"),
        score_label("anomaly_score").alias("score_label"),
        money_label("excess_cost_usd").alias("excess_label"),
    )


def connector_cost_share(daily: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Each connector's share of trailing spend and the cumulative share by rank."""
    per_connector = recent_period_rows(daily, period_days).groupBy("connector").agg(
        _cent_sum("total_cost_usd").alias("total_cost_usd")
    )
    return _with_spend_ranks(per_connector, "connector").select(
        "connector", "total_cost_usd", "share", "spend_rank", "cumulative_share"
    )


def top_connectors(daily: DataFrame, scored: DataFrame, k: int = TOP_CONNECTORS,
                   period_days: int = PERIOD_DAYS) -> DataFrame:
    """The ``k`` connectors with the highest trailing spend, with flags in that period."""
    per_connector = (
        recent_period_rows(daily, period_days)
        .where(F.col("connector").isNotNull())
        .groupBy("connector")
        .agg(_cent_sum("total_cost_usd").alias("total_cost_usd"))
    )
    top = per_connector.orderBy(F.col("total_cost_usd").desc(), F.col("connector").asc()).limit(k)
    flagged = (
        scored.where(F.col("is_anomaly") & (F.col("usage_date") >= period_start(daily, period_days)))
        .groupBy("connector")
        .agg(F.count(F.lit(1)).alias("flagged_days"))
    )
    ranked = Window.orderBy(F.col("total_cost_usd").desc(), F.col("connector").asc())
    return (
        top.join(flagged, "connector", "left")
        .select(
            F.row_number().over(ranked).cast("int").alias("spend_rank"),
            "connector",
            "total_cost_usd",
            F.coalesce(F.col("flagged_days"), F.lit(0)).cast("long").alias("flagged_days"),
        )
    )


def monthly_cost_rollup(daily: DataFrame) -> DataFrame:
    """Monthly spend per (owner, connector, environment), per owner and per month.

    One grouping-sets aggregation; ``grouping_id`` names the level, so a NULL
    key at a finer level stays distinct from a rolled-up column.
    """
    with_month = daily.withColumn("month", F.trunc("usage_date", "month"))
    rolled = with_month.groupingSets(
        [["month", "owner", "connector", "environment"], ["month", "owner"], ["month"]],
        "month", "owner", "connector", "environment",
    ).agg(
        F.grouping_id().alias("_gid"),
        _cent_sum("total_cost_usd").alias("total_cost_usd"),
        F.sum("rows_synced").alias("rows_synced"),
        F.count(F.lit(1)).alias("day_rows"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("connector"))
        .when(F.col("_gid") == 3, F.lit("owner"))
        .otherwise(F.lit("month"))
    )
    return rolled.select(
        "month", level.alias("level"), "owner", "connector", "environment",
        "total_cost_usd", "rows_synced", "day_rows",
    )


def owner_anomaly_rollup(scored: DataFrame) -> DataFrame:
    """Per owner over all history: flags, connectors flagged, excess and last flag."""
    flagged = scored.where(F.col("is_anomaly") & F.col("owner").isNotNull())
    return flagged.groupBy("owner").agg(
        F.count(F.lit(1)).alias("flagged_count"),
        F.count_distinct("connector").alias("connector_count"),
        r2(_cent_sum("excess_cost_usd")).alias("identified_excess_cost_usd"),
        F.max("usage_date").alias("last_flag_date"),
    )


def connector_anomaly_history(scored: DataFrame) -> DataFrame:
    """Per connector: series length, flags, excess, worst score and dates."""
    flag = F.col("is_anomaly")
    return scored.groupBy("connector").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(flag).alias("flagged_count"),
        r2(from_cents(F.coalesce(F.sum(F.when(flag, cents("excess_cost_usd"))), F.lit(0)))).alias(
            "identified_excess_cost_usd"
        ),
        F.max("anomaly_score").alias("max_score"),
        F.max(F.when(flag, F.col("usage_date"))).alias("last_flag_date"),
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
    )


def warehouse_share(daily: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Split of each connector's trailing spend into connector and warehouse charges."""
    sums = (
        recent_period_rows(daily, period_days)
        .where(F.col("connector").isNotNull())
        .groupBy("connector")
        .agg(
            _cent_sum("connector_cost_usd").alias("connector_cost_usd"),
            _cent_sum("warehouse_cost_usd").alias("warehouse_cost_usd"),
            _cent_sum("total_cost_usd").alias("total_cost_usd"),
        )
    )
    parts = F.col("connector_cost_usd") + F.col("warehouse_cost_usd")
    return sums.select(
        "connector",
        "connector_cost_usd",
        "warehouse_cost_usd",
        "total_cost_usd",
        F.try_divide(F.col("warehouse_cost_usd"), F.nullif(parts, F.lit(0.0))).alias("warehouse_share"),
    )


def week_over_week_change(daily: DataFrame) -> DataFrame:
    """Each connector's spend in the latest 7 days against the 7 days before."""
    days_back = F.datediff(latest_value(daily), F.col("usage_date"))
    windowed = daily.where(F.col("connector").isNotNull()).withColumn("_back", days_back).where(
        (F.col("_back") >= 0) & (F.col("_back") <= 13)
    )
    days_back = F.col("_back")
    last = F.sum(F.when(days_back <= 6, cents("total_cost_usd")))
    prior = F.sum(F.when(days_back >= 7, cents("total_cost_usd")))
    sums = windowed.groupBy("connector").agg(
        from_cents(F.coalesce(last, F.lit(0))).alias("last_7_usd"),
        from_cents(F.coalesce(prior, F.lit(0))).alias("prior_7_usd"),
    )
    change = F.col("last_7_usd") - F.col("prior_7_usd")
    return sums.select(
        "connector",
        "last_7_usd",
        "prior_7_usd",
        change.alias("change_usd"),
        F.try_divide(change, F.nullif(F.col("prior_7_usd"), F.lit(0.0))).alias("change_ratio"),
    )


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Mean per-date cost of each connector by day of week (0 Monday .. 6 Sunday)."""
    per_date = (
        daily.where(F.col("connector").isNotNull())
        .groupBy("connector", "usage_date")
        .agg(from_cents(F.sum(cents("total_cost_usd"))).alias("y"))
    )
    return per_date.groupBy("connector", F.weekday("usage_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("date_count"),
        F.avg("y").alias("mean_cost_usd"),
    )


def owner_daily_cost(daily: DataFrame) -> DataFrame:
    """Daily spend per owner; a NULL owner keeps its own row."""
    return daily.groupBy("usage_date", "owner").agg(
        _cent_sum("total_cost_usd").alias("total_cost_usd"),
        F.sum("rows_synced").alias("rows_synced"),
        F.count_distinct("connector").alias("connector_count"),
    )


def owner_conflicts(daily: DataFrame) -> DataFrame:
    """Connector-days billed to two or more distinct owners."""
    per_day = (
        daily.where(F.col("connector").isNotNull())
        .groupBy("connector", "usage_date")
        .agg(
            F.array_sort(F.collect_set("owner")).alias("owners"),
            _cent_sum("total_cost_usd", zero_if_empty=False).alias("total_cost_usd"),
        )
    )
    return per_day.where(F.size("owners") >= 2).select(
        "connector", "usage_date", F.size("owners").cast("int").alias("owner_count"), "owners", "total_cost_usd"
    )


def series_gaps(daily: DataFrame) -> DataFrame:
    """Runs of calendar days without billing inside each connector's span."""
    dates = daily.where(F.col("connector").isNotNull()).select("connector", "usage_date").distinct()
    nxt = F.lead("usage_date").over(Window.partitionBy("connector").orderBy("usage_date"))
    stepped = dates.withColumn("_next", nxt).where(F.datediff("_next", "usage_date") > 1)
    return stepped.select(
        "connector",
        F.date_add("usage_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "usage_date") - 1).cast("int").alias("gap_days"),
    )


def weekday_calendar(daily: DataFrame) -> DataFrame:
    """Every calendar day of the billing span with weekday and generator factors."""
    span = daily.agg(F.min("usage_date").alias("_first"), F.max("usage_date").alias("_last"))
    days = span.where(F.col("_first").isNotNull()).select(
        "_first", F.explode(F.sequence("_first", "_last")).alias("usage_date")
    )
    billed = daily.select("usage_date").distinct().withColumn("has_billing", F.lit(True))
    wd = F.weekday("usage_date")
    return days.join(billed, "usage_date", "left").select(
        "usage_date",
        F.datediff("usage_date", "_first").cast("int").alias("day_index"),
        wd.cast("int").alias("weekday"),
        (wd >= 5).alias("is_weekend"),
        F.when(wd >= 5, F.lit(0.82)).otherwise(F.lit(1.0)).alias("weekend_factor"),
        (F.lit(1.0) + F.lit(0.0012) * F.datediff("usage_date", "_first")).alias("trend_factor"),
        F.coalesce(F.col("has_billing"), F.lit(False)).alias("has_billing"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same rules over ``billing_lines``.

_DAILY = f"({DAILY_COST_MODEL_SQL})"
_RECENT = f"(SELECT * FROM {_DAILY} AS d WHERE usage_date >= (SELECT max(usage_date) FROM {_DAILY} AS x) - INTERVAL {PERIOD_DAYS - 1} DAY)"
_SCORED = f"({SCORED_FRAME_SQL})"


def _r2(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


LATEST_USAGE_DATE_SQL = f"""
SELECT max(usage_date) AS latest_date, min(usage_date) AS earliest_date,
       count(DISTINCT usage_date) AS date_count
FROM {_DAILY} AS d
"""

RECENT_PERIOD_ROWS_SQL = f"""
SELECT usage_date, connector, owner, environment, rows_synced, connector_cost_usd,
       warehouse_cost_usd, total_cost_usd, cost_per_million_rows_usd
FROM {_RECENT} AS r
"""

TRAILING_30_DAY_SPEND_SQL = f"""
SELECT CAST(max(usage_date) - INTERVAL {PERIOD_DAYS - 1} DAY AS DATE) AS period_start,
       max(usage_date) AS period_end,
       (SELECT {_r2("coalesce(sum(total_cost_usd), 0.0)")} FROM {_RECENT} AS r) AS last_30_day_cost_usd
FROM {_DAILY} AS d
"""

OWNER_SPEND_SQL = f"""
WITH o AS (
    SELECT owner, coalesce(sum(total_cost_usd), 0.0) AS total_cost_usd
    FROM {_RECENT} AS r WHERE owner IS NOT NULL GROUP BY owner
)
SELECT owner, total_cost_usd,
       CAST(row_number() OVER (ORDER BY total_cost_usd DESC, owner) AS INTEGER) AS spend_rank,
       total_cost_usd / nullif(sum(total_cost_usd) OVER (), 0) AS share
FROM o
"""

TOP_OWNER_SQL = f"""
SELECT (SELECT owner FROM ({OWNER_SPEND_SQL}) AS s WHERE spend_rank = 1) AS highest_cost_owner,
       (SELECT total_cost_usd FROM ({OWNER_SPEND_SQL}) AS s WHERE spend_rank = 1) AS total_cost_usd
"""

ANOMALY_COUNT_SQL = f"SELECT count(*) FILTER (WHERE is_anomaly) AS anomaly_count FROM {_SCORED} AS s"

IDENTIFIED_EXCESS_SQL = f"""
SELECT {_r2("coalesce(sum(excess_cost_usd) FILTER (WHERE is_anomaly), 0.0)")} AS identified_excess_cost_usd
FROM {_SCORED} AS s
"""

KPI_SUMMARY_SQL = f"""
SELECT (SELECT max(usage_date) FROM {_DAILY} AS d) AS latest_date,
       (SELECT {_r2("coalesce(sum(total_cost_usd), 0.0)")} FROM {_RECENT} AS r) AS last_30_day_cost_usd,
       (SELECT count(*) FILTER (WHERE is_anomaly) FROM {_SCORED} AS s) AS anomaly_count,
       (SELECT {_r2("coalesce(sum(excess_cost_usd) FILTER (WHERE is_anomaly), 0.0)")} FROM {_SCORED} AS s)
           AS identified_excess_cost_usd,
       (SELECT owner FROM ({OWNER_SPEND_SQL}) AS o WHERE spend_rank = 1) AS highest_cost_owner,
       f.current_daily_run_rate_usd, f.next_30_day_forecast_usd, f.daily_trend_usd
FROM ({SPEND_FORECAST_SQL}) AS f
"""

KPI_CARDS_SQL = f"""
WITH k AS ({KPI_SUMMARY_SQL})
SELECT * FROM (
    SELECT 1 AS card_order, '30-day cost' AS card_label, last_30_day_cost_usd AS value_usd,
           '$' || format('{{:,.0f}}', last_30_day_cost_usd) AS value_label, latest_date AS badge_date FROM k
    UNION ALL
    SELECT 2, '30-day forecast', next_30_day_forecast_usd,
           '$' || format('{{:,.0f}}', next_30_day_forecast_usd), latest_date FROM k
    UNION ALL
    SELECT 3, 'Cost anomalies', CAST(anomaly_count AS DOUBLE), CAST(anomaly_count AS VARCHAR), latest_date FROM k
    UNION ALL
    SELECT 4, 'Excess cost found', identified_excess_cost_usd,
           '$' || format('{{:,.0f}}', identified_excess_cost_usd), latest_date FROM k
) AS cards
"""

_TREND = f"""
(SELECT usage_date, coalesce(sum(total_cost_usd), 0.0) AS total_cost_usd FROM {_DAILY} AS d
 GROUP BY usage_date ORDER BY usage_date DESC LIMIT {TREND_DATES})
"""

COST_TREND_SERIES_SQL = f"""
WITH t AS (
    SELECT usage_date, CAST(row_number() OVER (ORDER BY usage_date) - 1 AS INTEGER) AS position,
           count(*) OVER () AS n, total_cost_usd,
           min(total_cost_usd) OVER () AS low_usd, max(total_cost_usd) OVER () AS high_usd
    FROM {_TREND} AS kept
)
SELECT usage_date, position, position / greatest(n - 1, 1) AS x_fraction, total_cost_usd, low_usd, high_usd,
       (high_usd - total_cost_usd) / greatest(high_usd - low_usd, 1.0) AS depth_fraction
FROM t
"""

TREND_RANGE_SQL = f"""
SELECT min(total_cost_usd) AS low_usd, max(total_cost_usd) AS high_usd, CAST(count(*) AS INTEGER) AS date_count,
       'Low $' || format('{{:,.0f}}', min(total_cost_usd)) AS low_label,
       'High $' || format('{{:,.0f}}', max(total_cost_usd)) AS high_label
FROM {_TREND} AS kept
"""

REVIEW_QUEUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY excess_cost_usd DESC, usage_date, connector, owner NULLS FIRST,
                                        environment NULLS FIRST) AS INTEGER) AS queue_rank,
       usage_date, connector, total_cost_usd, anomaly_score, excess_cost_usd,
       '$' || format('{{:,.0f}}', total_cost_usd) AS cost_label,
       format('{{:.1f}}', anomaly_score) AS score_label,
       '$' || format('{{:,.0f}}', excess_cost_usd) AS excess_label
FROM (SELECT * FROM {_SCORED} AS s WHERE is_anomaly
      ORDER BY excess_cost_usd DESC, usage_date, connector, owner NULLS FIRST, environment NULLS FIRST
      LIMIT {QUEUE_SIZE}) AS top
"""

CONNECTOR_COST_SHARE_SQL = f"""
WITH c AS (
    SELECT connector, coalesce(sum(total_cost_usd), 0.0) AS total_cost_usd FROM {_RECENT} AS r GROUP BY connector
),
s AS (
    SELECT connector, total_cost_usd, total_cost_usd / nullif(sum(total_cost_usd) OVER (), 0) AS share,
           CAST(row_number() OVER (ORDER BY total_cost_usd DESC, connector NULLS LAST) AS INTEGER) AS spend_rank
    FROM c
)
SELECT connector, total_cost_usd, share, spend_rank,
       sum(share) OVER (ORDER BY spend_rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM s
"""

TOP_CONNECTORS_SQL = f"""
WITH c AS (
    SELECT connector, coalesce(sum(total_cost_usd), 0.0) AS total_cost_usd
    FROM {_RECENT} AS r WHERE connector IS NOT NULL GROUP BY connector
    ORDER BY total_cost_usd DESC, connector LIMIT {TOP_CONNECTORS}
),
f AS (
    SELECT connector, count(*) AS flagged_days FROM {_SCORED} AS s
    WHERE is_anomaly AND usage_date >= (SELECT max(usage_date) FROM {_DAILY} AS x) - INTERVAL {PERIOD_DAYS - 1} DAY
    GROUP BY connector
)
SELECT CAST(row_number() OVER (ORDER BY c.total_cost_usd DESC, c.connector) AS INTEGER) AS spend_rank,
       c.connector, c.total_cost_usd, coalesce(f.flagged_days, 0) AS flagged_days
FROM c LEFT JOIN f USING (connector)
"""

MONTHLY_COST_ROLLUP_SQL = f"""
WITH d AS (SELECT *, CAST(date_trunc('month', usage_date) AS DATE) AS month FROM {_DAILY} AS x)
SELECT month, 'connector' AS level, owner, connector, environment,
       coalesce(sum(total_cost_usd), 0.0) AS total_cost_usd, sum(rows_synced) AS rows_synced, count(*) AS day_rows
FROM d GROUP BY month, owner, connector, environment
UNION ALL
SELECT month, 'owner', owner, NULL, NULL, coalesce(sum(total_cost_usd), 0.0), sum(rows_synced), count(*)
FROM d GROUP BY month, owner
UNION ALL
SELECT month, 'month', NULL, NULL, NULL, coalesce(sum(total_cost_usd), 0.0), sum(rows_synced), count(*)
FROM d GROUP BY month
"""

OWNER_ANOMALY_ROLLUP_SQL = f"""
SELECT owner, count(*) AS flagged_count, count(DISTINCT connector) AS connector_count,
       {_r2("coalesce(sum(excess_cost_usd), 0.0)")} AS identified_excess_cost_usd,
       max(usage_date) AS last_flag_date
FROM {_SCORED} AS s WHERE is_anomaly AND owner IS NOT NULL GROUP BY owner
"""

CONNECTOR_ANOMALY_HISTORY_SQL = f"""
SELECT connector, count(*) AS row_count, count(*) FILTER (WHERE is_anomaly) AS flagged_count,
       {_r2("coalesce(sum(excess_cost_usd) FILTER (WHERE is_anomaly), 0.0)")} AS identified_excess_cost_usd,
       max(anomaly_score) AS max_score, max(usage_date) FILTER (WHERE is_anomaly) AS last_flag_date,
       min(usage_date) AS first_date, max(usage_date) AS last_date
FROM {_SCORED} AS s GROUP BY connector
"""

WAREHOUSE_SHARE_SQL = f"""
WITH c AS (
    SELECT connector, coalesce(sum(connector_cost_usd), 0.0) AS connector_cost_usd,
           coalesce(sum(warehouse_cost_usd), 0.0) AS warehouse_cost_usd,
           coalesce(sum(total_cost_usd), 0.0) AS total_cost_usd
    FROM {_RECENT} AS r WHERE connector IS NOT NULL GROUP BY connector
)
SELECT connector, connector_cost_usd, warehouse_cost_usd, total_cost_usd,
       warehouse_cost_usd / nullif(connector_cost_usd + warehouse_cost_usd, 0) AS warehouse_share
FROM c
"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH l AS (SELECT max(usage_date) AS latest FROM {_DAILY} AS x),
w AS (
    SELECT connector,
           coalesce(sum(total_cost_usd) FILTER (WHERE usage_date >= latest - INTERVAL 6 DAY), 0.0) AS last_7_usd,
           coalesce(sum(total_cost_usd) FILTER (WHERE usage_date < latest - INTERVAL 6 DAY), 0.0) AS prior_7_usd
    FROM {_DAILY} AS d, l
    WHERE connector IS NOT NULL AND usage_date >= latest - INTERVAL 13 DAY AND usage_date <= latest
    GROUP BY connector
)
SELECT connector, last_7_usd, prior_7_usd, last_7_usd - prior_7_usd AS change_usd,
       (last_7_usd - prior_7_usd) / nullif(prior_7_usd, 0) AS change_ratio
FROM w
"""

WEEKDAY_PROFILE_SQL = f"""
WITH p AS (
    SELECT connector, usage_date, sum(total_cost_usd) AS y FROM {_DAILY} AS d
    WHERE connector IS NOT NULL GROUP BY connector, usage_date
)
SELECT connector, isodow(usage_date) - 1 AS weekday, count(*) AS date_count, avg(y) AS mean_cost_usd
FROM p GROUP BY connector, isodow(usage_date) - 1
"""

OWNER_DAILY_COST_SQL = f"""
SELECT usage_date, owner, coalesce(sum(total_cost_usd), 0.0) AS total_cost_usd, sum(rows_synced) AS rows_synced,
       count(DISTINCT connector) AS connector_count
FROM {_DAILY} AS d GROUP BY usage_date, owner
"""

OWNER_CONFLICTS_SQL = f"""
SELECT connector, usage_date, CAST(count(DISTINCT owner) AS INTEGER) AS owner_count,
       list_sort(list_distinct(list(owner))) AS owners, sum(total_cost_usd) AS total_cost_usd
FROM {_DAILY} AS d WHERE connector IS NOT NULL
GROUP BY connector, usage_date HAVING count(DISTINCT owner) >= 2
"""

SERIES_GAPS_SQL = f"""
WITH dates AS (SELECT DISTINCT connector, usage_date FROM {_DAILY} AS d WHERE connector IS NOT NULL),
n AS (SELECT connector, usage_date, lead(usage_date) OVER (PARTITION BY connector ORDER BY usage_date) AS nxt
      FROM dates)
SELECT connector, CAST(usage_date + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(nxt - INTERVAL 1 DAY AS DATE) AS gap_end, CAST(nxt - usage_date - 1 AS INTEGER) AS gap_days
FROM n WHERE nxt - usage_date > 1
"""

WEEKDAY_CALENDAR_SQL = f"""
WITH span AS (SELECT min(usage_date) AS first_day, max(usage_date) AS last_day FROM {_DAILY} AS d),
days AS (SELECT CAST(g.generate_series AS DATE) AS usage_date, first_day
         FROM span, generate_series(span.first_day, span.last_day, INTERVAL 1 DAY) AS g),
billed AS (SELECT DISTINCT usage_date FROM {_DAILY} AS d)
SELECT days.usage_date, CAST(days.usage_date - first_day AS INTEGER) AS day_index,
       CAST(isodow(days.usage_date) - 1 AS INTEGER) AS weekday, isodow(days.usage_date) >= 6 AS is_weekend,
       CASE WHEN isodow(days.usage_date) >= 6 THEN 0.82 ELSE 1.0 END AS weekend_factor,
       1 + 0.0012 * (days.usage_date - first_day) AS trend_factor,
       billed.usage_date IS NOT NULL AS has_billing
FROM days LEFT JOIN billed ON days.usage_date = billed.usage_date
"""


def owner_handover_timeline(daily: DataFrame) -> DataFrame:
    """Per connector, the unbroken periods during which each owner was billed.

    Dates are the connector's billed dates in order; a period is a maximal run
    of consecutive billed dates of the connector on which the owner appears
    (gaps-and-islands: the connector's date rank minus the owner's own rank is
    constant within a run).  NULL owners are left out.
    """
    per_day = (
        daily.where(F.col("connector").isNotNull())
        .groupBy("connector", "usage_date", "owner")
        .agg(_cent_sum("total_cost_usd").alias("_cost"))
    )
    billed = per_day.select("connector", "usage_date").distinct().withColumn(
        "_date_rank", F.row_number().over(Window.partitionBy("connector").orderBy("usage_date"))
    )
    owned = per_day.where(F.col("owner").isNotNull()).join(billed, ["connector", "usage_date"])
    island = F.col("_date_rank") - F.row_number().over(
        Window.partitionBy("connector", "owner").orderBy("usage_date")
    )
    runs = owned.withColumn("_island", island)
    return runs.groupBy("connector", "owner", "_island").agg(
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
        F.count(F.lit(1)).alias("billed_days"),
        F.sum("_cost").alias("total_cost_usd"),
    ).drop("_island")


OWNER_HANDOVER_TIMELINE_SQL = f"""
WITH per_day AS (
    SELECT connector, usage_date, owner, coalesce(sum(total_cost_usd), 0.0) AS cost
    FROM {_DAILY} AS d WHERE connector IS NOT NULL GROUP BY connector, usage_date, owner
),
billed AS (
    SELECT connector, usage_date, row_number() OVER (PARTITION BY connector ORDER BY usage_date) AS date_rank
    FROM (SELECT DISTINCT connector, usage_date FROM per_day) AS x
),
runs AS (
    SELECT p.connector, p.owner, p.usage_date, p.cost,
           b.date_rank - row_number() OVER (PARTITION BY p.connector, p.owner ORDER BY p.usage_date) AS island
    FROM per_day AS p JOIN billed AS b USING (connector, usage_date)
    WHERE p.owner IS NOT NULL
)
SELECT connector, owner, min(usage_date) AS first_date, max(usage_date) AS last_date,
       count(*) AS billed_days, sum(cost) AS total_cost_usd
FROM runs GROUP BY connector, owner, island
"""


PRICE_DRIFT_MONTHS = 3


def connector_unit_price_drift(daily: DataFrame, months: int = PRICE_DRIFT_MONTHS) -> DataFrame:
    """Per connector and month, cost per million rows against the mean of the
    connector's previous ``months`` monthly unit costs, to tell price changes
    from volume growth.  Months without volume have no unit cost and are left
    out of the baseline; the window is per connector, one row per month.
    """
    monthly = (
        daily.where(F.col("connector").isNotNull())
        .groupBy("connector", F.trunc("usage_date", "month").alias("month"))
        .agg(
            F.sum(cents("total_cost_usd")).alias("_cents"),
            F.sum("rows_synced").alias("rows_synced"),
        )
    )
    unit = F.try_divide(from_cents("_cents"), F.nullif(F.col("rows_synced"), F.lit(0)).cast("double")) * 1000000.0
    priced = monthly.select("connector", "month", "rows_synced", unit.alias("unit_cost_usd"))
    prior = Window.partitionBy("connector").orderBy("month").rowsBetween(-months, -1)
    baseline = F.avg("unit_cost_usd").over(prior)
    return priced.select(
        "connector",
        "month",
        "rows_synced",
        "unit_cost_usd",
        baseline.alias("baseline_unit_cost_usd"),
        (F.try_divide(F.col("unit_cost_usd"), F.nullif(baseline, F.lit(0.0))) - 1.0).alias("drift_ratio"),
    )


CONNECTOR_UNIT_PRICE_DRIFT_SQL = f"""
WITH m AS (
    SELECT connector, CAST(date_trunc('month', usage_date) AS DATE) AS month,
           sum(total_cost_usd) AS total, sum(rows_synced) AS rows_synced
    FROM {_DAILY} AS d WHERE connector IS NOT NULL GROUP BY 1, 2
),
p AS (SELECT connector, month, rows_synced, total / nullif(rows_synced, 0) * 1000000 AS unit_cost_usd FROM m)
SELECT connector, month, rows_synced, unit_cost_usd,
       avg(unit_cost_usd) OVER (PARTITION BY connector ORDER BY month
                                ROWS BETWEEN {PRICE_DRIFT_MONTHS} PRECEDING AND 1 PRECEDING) AS baseline_unit_cost_usd,
       unit_cost_usd / nullif(avg(unit_cost_usd) OVER (PARTITION BY connector ORDER BY month
                                ROWS BETWEEN {PRICE_DRIFT_MONTHS} PRECEDING AND 1 PRECEDING), 0) - 1 AS drift_ratio
FROM p
"""
