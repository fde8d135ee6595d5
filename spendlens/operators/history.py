"""What a connector's own history says: drivers of flagged days, lasting shifts of
the cost level, and how forecasts of past months would have done.

All three look back over a connector's dates with billing, however far apart, with
row frames over the daily series.  A series has one row a date, so its window
stays small whatever the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.rounding import cents, from_cents, micros, micros_to_cents, r2
from spendlens.operators.anomaly import ANOMALY_FLAGS_SQL
from spendlens.operators.forecast import LOOKBACK_DATES
from spendlens.operators.lines import current_lines_sql
from spendlens.operators.model import DAILY_COST_MODEL_SQL
from spendlens.sources.billing import BILLING_INGEST_SQL

REFERENCE_DATES = 28


def connector_series(daily: DataFrame) -> DataFrame:
    """Whole-cent cost per connector and date, over owners and environments; 0 where every total is missing."""
    return (
        daily.where(F.col("connector").isNotNull())
        .groupBy("connector", "usage_date")
        .agg(F.coalesce(F.sum(cents("total_cost_usd")), F.lit(0)).alias("cents"))
    )


def _by_date(first: int, last: int):
    return Window.partitionBy("connector").orderBy("usage_date").rowsBetween(first, last)


def anomaly_drivers(billing: DataFrame, daily: DataFrame, flags: DataFrame, reference_dates: int = REFERENCE_DATES) -> DataFrame:
    """Each flagged day's cost and volume by resource, against the resource's mean over the dates before.

    ``billing`` holds typed lines with their ``resource``.  The mean is taken over
    the connector's latest ``reference_dates`` earlier dates, those without the
    resource included, so the increases of a day sum to its cost above the mean
    day.  Resources rank by increase.  Only days that a flagged day refers to are
    joined, one row a resource and day.
    """
    dates = connector_series(daily).select("connector", "usage_date", F.collect_list("usage_date").over(_by_date(-reference_dates, -1)).alias("earlier"))
    flagged = flags.select("connector", "usage_date").distinct().join(dates, ["connector", "usage_date"])
    needed = flagged.select(
        "connector",
        F.col("usage_date").alias("flagged_date"),
        F.size("earlier").alias("n"),
        F.explode(F.concat("earlier", F.array("usage_date"))).alias("usage_date"),
    )
    by_resource = billing.where("usage_date IS NOT NULL AND connector IS NOT NULL").groupBy("connector", "usage_date", "resource").agg(
        F.coalesce(F.sum(micros("total_cost_usd")), F.lit(0)).alias("cost"), F.coalesce(F.sum("rows_synced"), F.lit(0)).alias("rows")
    )
    that_day = F.col("usage_date") == F.col("flagged_date")

    def total(column: str, which: Column) -> Column:
        return F.sum(F.when(which, F.col(column)).otherwise(0))

    sums = by_resource.join(needed, ["connector", "usage_date"]).groupBy("connector", "flagged_date", "n", "resource").agg(
        total("cost", that_day).alias("cost"),
        total("cost", ~that_day).alias("earlier_cost"),
        total("rows", that_day).alias("rows_synced"),
        total("rows", ~that_day).alias("earlier_rows"),
    )
    n = F.greatest("n", F.lit(1))
    exact = F.col("cost") * n - F.col("earlier_cost")
    ranked = Window.partitionBy("connector", "flagged_date").orderBy(exact.desc(), "resource")
    return sums.select(
        "connector",
        F.col("flagged_date").alias("usage_date"),
        F.row_number().over(ranked).alias("driver_rank"),
        "resource",
        (F.col("cost") / 1e6).alias("cost_usd"),
        F.round(F.col("earlier_cost") / n / 1e6, 6).alias("usual_usd"),
        F.round(exact / n / 1e6, 6).alias("increase_usd"),
        "rows_synced",
        (F.col("earlier_rows") / n).alias("usual_rows_synced"),
    )


def cost_level_shifts(daily: DataFrame, dates: int = REFERENCE_DATES) -> DataFrame:
    """Each connector's largest lasting change of cost, with the date from which the new level holds.

    Every date with enough neighbours is tried as the start of a new level: the
    median of the ``dates`` before it against that of the ``dates`` from it on.
    Medians ignore single spikes.  They are compared exactly, as sums of the two
    middle values in cents; the earliest date wins a tie.
    """

    def middle(first: int, last: int) -> Column:
        ordered = F.sort_array(F.collect_list("cents").over(_by_date(first, last)))
        values = F.get(ordered, F.lit((dates - 1) // 2)) + F.get(ordered, F.lit(dates // 2))
        return F.when(F.size(ordered) == dates, values)

    levels = connector_series(daily).select("connector", "usage_date", middle(-dates, -1).alias("before"), middle(0, dates - 1).alias("after"))
    change = F.col("after") - F.col("before")
    earliest = F.struct(F.abs(change), -F.unix_date("usage_date"))
    best = levels.where(change.isNotNull()).groupBy("connector").agg(F.max_by(F.struct("usage_date", "before", "after"), earliest).alias("at"))
    before, after = F.col("at.before") / 200.0, F.col("at.after") / 200.0
    return best.select(
        "connector",
        F.col("at.usage_date").alias("shift_date"),
        before.alias("before_usd"),
        after.alias("after_usd"),
        F.round((F.col("at.after") - F.col("at.before")) / 200.0, 3).alias("change_usd"),
        F.try_divide(after, before).alias("change_ratio"),
    )


def forecast_backtest(daily: DataFrame, lookback: int = LOOKBACK_DATES) -> DataFrame:
    """Forecasts of every complete past month from the dates before it, against what was spent.

    A straight line through the last ``lookback`` dates is compared with the mean
    cost of each weekday among them.  Months need that many dates before them.  The
    first date of a month carries the dates before it along, so one pass over each
    series serves all of its months.
    """
    month = F.trunc("usage_date", "MM").alias("month")
    point = F.struct(F.weekday("usage_date").alias("weekday"), from_cents("cents").alias("y"))
    rows = connector_series(daily).select("connector", month, "usage_date", "cents", F.collect_list(point).over(_by_date(-lookback, -1)).alias("earlier"))
    last_date = daily.agg(F.max("usage_date").alias("last")).scalar()
    months = (
        rows.groupBy("connector", "month")
        .agg(F.sum("cents").alias("actual"), F.min_by("earlier", "usage_date").alias("earlier"))
        .where((F.size("earlier") == lookback) & (F.last_day("month") <= last_date))
    )
    points = months.select("connector", "month", "actual", F.posexplode("earlier").alias("position", "point"))
    y, weekday, i = F.col("point.y"), F.col("point.weekday"), F.col("position").cast("double")
    fits = points.groupBy("connector", "month", "actual").agg(
        F.regr_slope(y, i).alias("slope"),
        F.regr_intercept(y, i).alias("intercept"),
        F.array(*[F.coalesce(F.avg(F.when(weekday == d, y)), F.avg(y)) for d in range(7)]).alias("usual"),
    )
    days = F.sequence("month", F.last_day("month"))
    line = F.aggregate(
        F.sequence(F.lit(lookback), F.lit(lookback - 1) + F.size(days)),
        F.lit(0.0),
        lambda total, at: total + F.greatest(F.lit(0.0), F.col("slope") * at + F.col("intercept")),
    )
    by_weekday = F.aggregate(days, F.lit(0.0), lambda total, day: total + F.get("usual", F.weekday(day)))
    found = fits.select(
        "connector",
        "month",
        r2(from_cents("actual")).alias("actual_usd"),
        r2(line).alias("line_forecast_usd"),
        r2(by_weekday).alias("weekday_forecast_usd"),
    )
    return found.select(
        "*",
        r2(F.col("line_forecast_usd") - F.col("actual_usd")).alias("line_error_usd"),
        r2(F.col("weekday_forecast_usd") - F.col("actual_usd")).alias("weekday_error_usd"),
    )


def monthly_cost_bridge(current: DataFrame) -> DataFrame:
    """Why each connector's spend changed from the month before: volume, price per row, a start or a stop.

    ``current`` holds typed lines, one per line id.  A month is counted for
    itself and as the month before the next one, so both sides of a change meet
    in one aggregation instead of a join.
    """
    month = F.trunc("usage_date", "MM")
    sums = current.where("usage_date IS NOT NULL AND connector IS NOT NULL").groupBy(F.lower(F.trim("connector")).alias("connector"), month.alias("month")).agg(
        F.coalesce(F.sum(micros("total_cost_usd")), F.lit(0)).alias("cost"), F.coalesce(F.sum("rows_synced"), F.lit(0)).alias("rows")
    )
    last = sums.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    sides = F.array(*[F.struct(F.add_months("month", i).alias("month"), F.lit(i).alias("side")) for i in (0, 1)])
    spread = sums.select("connector", "cost", "rows", F.explode(sides).alias("at")).select("connector", "cost", "rows", "at.*")
    values = F.struct("cost", "rows")
    both = spread.groupBy("connector", "month").agg(F.max(F.when(F.col("side") == 1, values)).alias("old"), F.max(F.when(F.col("side") == 0, values)).alias("new"))
    kind = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("new").isNull(), "stopped")
        .when((F.col("old.rows") == 0) | (F.col("new.rows") == 0), "no_volume")
        .otherwise("continued")
    )
    before, now = F.coalesce("old.cost", F.lit(0)), F.coalesce("new.cost", F.lit(0))
    volume = F.when(F.col("kind") == "continued", F.try_divide(before * (F.col("new.rows") - F.col("old.rows")).cast("double"), F.col("old.rows")))
    return (
        both.join(F.broadcast(last), (F.col("month") > F.col("first")) & (F.col("month") <= F.col("last")))
        .withColumn("kind", kind)
        .select(
            "connector",
            "month",
            "kind",
            micros_to_cents(before).alias("previous_usd"),
            micros_to_cents(now).alias("spend_usd"),
            micros_to_cents(now - before).alias("change_usd"),
            micros_to_cents(volume).alias("volume_effect_usd"),
            micros_to_cents(now - before - volume).alias("price_effect_usd"),
        )
    )


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL over ``billing_lines``.

_SERIES_SQL = f"""
SELECT connector, usage_date, coalesce(sum(CAST(total_cost_usd AS DECIMAL(18, 2))), 0) AS y
FROM ({DAILY_COST_MODEL_SQL}) AS daily WHERE connector IS NOT NULL GROUP BY ALL
"""

ANOMALY_DRIVERS_SQL = f"""
WITH dates AS (SELECT connector, usage_date, row_number() OVER (PARTITION BY connector ORDER BY usage_date) AS pos
               FROM ({_SERIES_SQL}) AS s),
flagged AS (SELECT DISTINCT connector, usage_date, pos FROM ({ANOMALY_FLAGS_SQL}) AS f JOIN dates USING (connector, usage_date)),
days AS (SELECT f.connector, f.usage_date AS flagged_date, d.usage_date, least(f.pos - 1, {REFERENCE_DATES}) AS n
         FROM flagged f JOIN dates d ON f.connector = d.connector AND d.pos BETWEEN f.pos - {REFERENCE_DATES} AND f.pos),
typed AS ({BILLING_INGEST_SQL.replace("SELECT", "SELECT resource,", 1)}),
sums AS (
    SELECT connector, flagged_date, n, resource,
           coalesce(sum(CAST(total_cost_usd AS DECIMAL(18, 2))) FILTER (usage_date = flagged_date), 0) AS cost,
           coalesce(sum(CAST(total_cost_usd AS DECIMAL(18, 2))) FILTER (usage_date < flagged_date), 0) AS earlier,
           coalesce(sum(rows_synced) FILTER (usage_date = flagged_date), 0) AS rows_now,
           coalesce(sum(rows_synced) FILTER (usage_date < flagged_date), 0) AS rows_earlier
    FROM typed JOIN days USING (connector, usage_date) GROUP BY ALL
)
SELECT connector, flagged_date AS usage_date,
       CAST(row_number() OVER (PARTITION BY connector, flagged_date ORDER BY cost * n - earlier DESC, resource) AS INTEGER) AS driver_rank,
       resource, CAST(cost AS DOUBLE) AS cost_usd, round(CAST(earlier AS DOUBLE) / n, 6) AS usual_usd,
       round(CAST(cost * n - earlier AS DOUBLE) / n, 6) AS increase_usd,
       CAST(rows_now AS BIGINT) AS rows_synced, CAST(rows_earlier AS DOUBLE) / n AS usual_rows_synced
FROM sums
"""

COST_LEVEL_SHIFTS_SQL = f"""
WITH levels AS (
    SELECT connector, usage_date, median(CAST(y AS DOUBLE)) OVER earlier AS before_usd, median(CAST(y AS DOUBLE)) OVER later AS after_usd,
           count(*) OVER earlier AS n_before, count(*) OVER later AS n_after
    FROM ({_SERIES_SQL}) AS s
    WINDOW earlier AS (PARTITION BY connector ORDER BY usage_date ROWS BETWEEN {REFERENCE_DATES} PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY connector ORDER BY usage_date ROWS BETWEEN CURRENT ROW AND {REFERENCE_DATES - 1} FOLLOWING)
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY connector ORDER BY round(abs(after_usd - before_usd), 4) DESC, usage_date) AS place
    FROM levels WHERE n_before = {REFERENCE_DATES} AND n_after = {REFERENCE_DATES}
)
SELECT connector, usage_date AS shift_date, before_usd, after_usd, round(after_usd - before_usd, 3) AS change_usd,
       after_usd / nullif(before_usd, 0) AS change_ratio
FROM best WHERE place = 1
"""

FORECAST_BACKTEST_SQL = f"""
WITH series AS (SELECT *, date_trunc('month', usage_date) AS month, row_number() OVER (PARTITION BY connector ORDER BY usage_date) AS pos
                FROM ({_SERIES_SQL}) AS s),
months AS (
    SELECT connector, month, min(pos) AS first_at, CAST(sum(y) AS DOUBLE) AS actual, day(last_day(month)) AS days
    FROM series GROUP BY ALL
    HAVING min(pos) > {LOOKBACK_DATES} AND last_day(month) <= (SELECT max(usage_date) FROM ({DAILY_COST_MODEL_SQL}) AS d)
),
points AS (
    SELECT m.*, s.pos - m.first_at + {LOOKBACK_DATES} AS i, CAST(s.y AS DOUBLE) AS y, isodow(s.usage_date) AS weekday
    FROM months m JOIN series s ON s.connector = m.connector AND s.pos BETWEEN m.first_at - {LOOKBACK_DATES} AND m.first_at - 1
),
fit AS (SELECT connector, month, actual, days, regr_slope(y, i) AS a, regr_intercept(y, i) AS b, avg(y) AS mean
        FROM points GROUP BY ALL),
usual AS (SELECT connector, month, weekday, avg(y) AS mean FROM points GROUP BY ALL),
daily AS (SELECT f.*, k, greatest(0.0, a * ({LOOKBACK_DATES} + k) + b) AS line, coalesce(u.mean, f.mean) AS weekly
          FROM fit f JOIN range(31) AS r(k) ON k < f.days
          LEFT JOIN usual u ON u.connector = f.connector AND u.month = f.month
                           AND u.weekday = isodow(f.month + CAST(k AS INTEGER) * INTERVAL 1 DAY)),
found AS (SELECT connector, month, round_even(actual * 100, 0) / 100 AS actual_usd,
                 round_even(sum(line) * 100, 0) / 100 AS line_usd, round_even(sum(weekly) * 100, 0) / 100 AS weekly_usd
          FROM daily GROUP BY connector, month, actual)
SELECT connector, CAST(month AS DATE) AS month, actual_usd, line_usd AS line_forecast_usd, weekly_usd AS weekday_forecast_usd,
       line_usd - actual_usd AS line_error_usd, weekly_usd - actual_usd AS weekday_error_usd
FROM found
"""

MONTHLY_COST_BRIDGE_SQL = f"""
WITH sums AS (
    SELECT lower(trim(connector, ' ')) AS connector, CAST(date_trunc('month', usage_date) AS DATE) AS month,
           coalesce(sum(total_cost_usd), 0) AS c, CAST(coalesce(sum(rows_synced), 0) AS DOUBLE) AS v
    FROM ({current_lines_sql("billing_lines")}) AS lines WHERE usage_date IS NOT NULL AND connector IS NOT NULL GROUP BY ALL
),
keys AS (SELECT connector, month FROM sums UNION SELECT connector, CAST(month + INTERVAL 1 MONTH AS DATE) FROM sums),
pairs AS (
    SELECT k.*, o.c AS c0, n.c AS c1, o.v AS v0, n.v AS v1,
           CASE WHEN o.c IS NULL THEN 'new' WHEN n.c IS NULL THEN 'stopped' WHEN o.v = 0 OR n.v = 0 THEN 'no_volume' ELSE 'continued' END AS kind
    FROM keys AS k LEFT JOIN sums AS n USING (connector, month)
    LEFT JOIN sums AS o ON o.connector = k.connector AND o.month + INTERVAL 1 MONTH = k.month
)
SELECT connector, month, kind, round(coalesce(c0, 0), 2) AS previous_usd, round(coalesce(c1, 0), 2) AS spend_usd,
       round(coalesce(c1, 0) - coalesce(c0, 0), 2) AS change_usd,
       CASE WHEN kind = 'continued' THEN round(c0 * (v1 - v0) / v0, 2) END AS volume_effect_usd,
       CASE WHEN kind = 'continued' THEN round(c1 - c0 - c0 * (v1 - v0) / v0, 2) END AS price_effect_usd
FROM pairs WHERE month > (SELECT min(month) FROM sums) AND month <= (SELECT max(month) FROM sums)
"""
