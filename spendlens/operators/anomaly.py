"""Rolling robust anomaly scoring of daily connector cost.

For one series (by default one connector, its owners and environments
interleaved), rows are numbered ``t = 0, 1, ...`` by usage date, owner and
environment, NULLs first, ignoring calendar gaps.  With ``x`` the scored cost
and window ``N``:

* ``m[t]`` = median of ``x`` over rows ``t-N .. t-1`` (the current row excluded);
* ``dev[t]`` = ``|x[t-1] - m[t]|``, each residual against its own row's median;
* ``mad[t]`` = median of ``dev`` over rows ``t-N+1 .. t`` (current included);
* ``score`` = ``r2(0.6745 * (x - m) / mad)``, 0 when undefined, infinite or
  ``mad = 0``; ``is_anomaly = score >= threshold`` (one-sided);
* ``excess`` = ``r2(max(x - m, 0))``, 0 when undefined.

A median skips NULLs and is NULL unless its frame holds ``min_history``
non-NULL values.  Frames count rows, so they are row-based window frames.

Physical plan: one hash exchange on the series key and one sort; the median
frame and the spread frame are two stacked ``Window`` operators over that same
ordering.  Each median is the middle of a sorted ``collect_list`` over the
frame, which stays in the JVM (no Python UDF).  The series key bounds each
partition by the length of a daily series (a few hundred rows a year per
connector), however skewed the raw lines were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.rounding import cents, from_cents, r2
from spendlens.functions.stats import sorted_median
from spendlens.operators.model import DAILY_COLUMNS, DAILY_COST_MODEL_SQL, DAILY_KEYS

WINDOW = 28
THRESHOLD = 4.0
MIN_HISTORY = 14
ROBUST_SCALE = 0.6745

SCORED_COLUMNS = DAILY_COLUMNS + (
    "baseline_cost_usd",
    "anomaly_score",
    "is_anomaly",
    "excess_cost_usd",
)
FLAG_COLUMNS = DAILY_KEYS + (
    "total_cost_usd",
    "baseline_cost_usd",
    "anomaly_score",
    "is_anomaly",
    "excess_cost_usd",
)
# Column order of the written anomalies file: the series key comes after the
# daily columns, as the scorer re-attaches it.
EXPORT_COLUMNS = (
    "usage_date",
    "owner",
    "environment",
    "rows_synced",
    "connector_cost_usd",
    "warehouse_cost_usd",
    "total_cost_usd",
    "cost_per_million_rows_usd",
    "connector",
    "baseline_cost_usd",
    "anomaly_score",
    "is_anomaly",
    "excess_cost_usd",
)


def _finite_or_zero(q: Column) -> Column:
    bad = q.isNull() | F.isnan(q) | (F.abs(q) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(q)


def robust_z(value: Column, median: Column, spread: Column) -> Column:
    """Signed robust z-score in hundredths; 0 where it is undefined."""
    quotient = F.try_divide(F.lit(ROBUST_SCALE) * (value - median), F.nullif(spread, F.lit(0.0)))
    return r2(_finite_or_zero(quotient))


def score_frame(
    daily: DataFrame,
    value: str = "total_cost_usd",
    series: Sequence[Column | str] = ("connector",),
    order: Sequence[str] = ("usage_date", "owner", "environment"),
    window: int = WINDOW,
    min_history: int = MIN_HISTORY,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Daily rows with every intermediate of the rolling robust score.

    Adds ``_median`` (unrounded m), ``prior_count``, ``prior_cost_usd``,
    ``residual_usd``, ``mad_usd``, ``baseline_cost_usd``, ``anomaly_score``,
    ``is_anomaly`` and ``excess_cost_usd``.  Rows with a NULL connector are
    left out.  Unused columns are pruned by the optimizer, so selecting only
    the baseline skips the spread window.
    """
    if window < min_history:
        raise ValueError(f"window {window} is shorter than the minimum history {min_history}")
    x = F.col(value)
    w = Window.partitionBy(*series).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    prior_frame = w.rowsBetween(-window, -1)
    spread_frame = w.rowsBetween(-(window - 1), 0)

    # Each frame is collected once into a column, then sorted once; the
    # median and the count read that single array.
    staged = daily.where(F.col("connector").isNotNull()).select(
        "*",
        F.collect_list(x).over(prior_frame).alias("_prior_values"),
        F.lag(x).over(w).alias("prior_cost_usd"),
    )
    staged = staged.withColumn("_prior_values", F.sort_array("_prior_values"))
    staged = staged.select(
        [c for c in staged.columns if c != "_prior_values"]
        + [
            sorted_median(F.col("_prior_values"), min_history).alias("_median"),
            F.size("_prior_values").cast("int").alias("prior_count"),
        ]
    )
    staged = staged.withColumn("residual_usd", F.abs(F.col("prior_cost_usd") - F.col("_median")))
    staged = staged.withColumn("_residuals", F.collect_list("residual_usd").over(spread_frame))
    staged = staged.withColumn("_residuals", F.sort_array("_residuals"))
    staged = staged.withColumn("mad_usd", sorted_median(F.col("_residuals"), min_history)).drop("_residuals")

    m = F.col("_median")
    mad = F.col("mad_usd")
    score = robust_z(x, m, mad)
    excess = F.when(x.isNull() | m.isNull(), F.lit(0.0)).otherwise(r2(F.greatest(x - m, F.lit(0.0))))
    return staged.select(
        "*",
        r2(m).alias("baseline_cost_usd"),
        score.alias("anomaly_score"),
    ).select(
        "*",
        (F.col("anomaly_score") >= F.lit(float(threshold))).alias("is_anomaly"),
        excess.alias("excess_cost_usd"),
    )


def anomaly_scoring(daily: DataFrame, window: int = WINDOW, threshold: float = THRESHOLD,
                    min_history: int = MIN_HISTORY) -> DataFrame:
    """Every daily row with a connector, scored; flagged and unflagged rows alike."""
    return score_frame(daily, window=window, threshold=threshold, min_history=min_history).select(
        *SCORED_COLUMNS
    )


def rolling_baseline(daily: DataFrame, window: int = WINDOW, min_history: int = MIN_HISTORY) -> DataFrame:
    """Trailing median baseline over the previous ``window`` rows, with its count."""
    return score_frame(daily, window=window, min_history=min_history).select(
        *DAILY_KEYS, "total_cost_usd", "prior_count", "baseline_cost_usd"
    )


def lagged_residual(daily: DataFrame, window: int = WINDOW, min_history: int = MIN_HISTORY) -> DataFrame:
    """Previous row's cost and its absolute gap to the current row's median."""
    return score_frame(daily, window=window, min_history=min_history).select(
        *DAILY_KEYS, "total_cost_usd", "prior_cost_usd", "residual_usd"
    )


def rolling_mad(daily: DataFrame, window: int = WINDOW, min_history: int = MIN_HISTORY) -> DataFrame:
    """Rolling spread: median of the last ``window`` lagged residuals, unrounded."""
    return score_frame(daily, window=window, min_history=min_history).select(*DAILY_KEYS, "mad_usd")


def robust_score(daily: DataFrame, window: int = WINDOW, min_history: int = MIN_HISTORY) -> DataFrame:
    """Signed robust z-score per daily row; never NULL."""
    return score_frame(daily, window=window, min_history=min_history).select(*DAILY_KEYS, "anomaly_score")


def excess_cost(daily: DataFrame, window: int = WINDOW, min_history: int = MIN_HISTORY) -> DataFrame:
    """Cost above the trailing median, on every row whether flagged or not."""
    return score_frame(daily, window=window, min_history=min_history).select(
        *DAILY_KEYS, "total_cost_usd", "excess_cost_usd"
    )


def anomaly_flags(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Scored rows whose rounded score reaches ``threshold``."""
    return scored.where(F.col("anomaly_score") >= F.lit(float(threshold))).select(
        *DAILY_KEYS,
        "total_cost_usd",
        "baseline_cost_usd",
        "anomaly_score",
        (F.col("anomaly_score") >= F.lit(float(threshold))).alias("is_anomaly"),
        "excess_cost_usd",
    )


def anomaly_export(scored: DataFrame) -> DataFrame:
    """Flagged rows, all history, in the anomalies file's column order and row order."""
    return (
        scored.where("is_anomaly")
        .select(*EXPORT_COLUMNS)
        .orderBy("connector", "usage_date", F.col("owner").asc_nulls_first(),
                 F.col("environment").asc_nulls_first())
    )


def multi_environment_scoring(daily: DataFrame, window: int = WINDOW, threshold: float = THRESHOLD,
                              min_history: int = MIN_HISTORY) -> DataFrame:
    """Scoring with each (connector, environment) pair as its own series."""
    return score_frame(
        daily,
        series=("connector", "environment"),
        order=("usage_date", "owner"),
        window=window,
        threshold=threshold,
        min_history=min_history,
    ).select(*SCORED_COLUMNS)


def unit_cost_scoring(daily: DataFrame, window: int = WINDOW, threshold: float = THRESHOLD,
                      min_history: int = MIN_HISTORY) -> DataFrame:
    """Scoring of cost per million rows, to catch connectors that got pricier per row."""
    scored = score_frame(daily, value="cost_per_million_rows_usd", window=window,
                         threshold=threshold, min_history=min_history)
    return scored.select(
        *DAILY_KEYS,
        "cost_per_million_rows_usd",
        F.col("baseline_cost_usd").alias("baseline_unit_cost_usd"),
        F.col("anomaly_score").alias("unit_score"),
        "is_anomaly",
        F.col("excess_cost_usd").alias("excess_unit_cost_usd"),
    )


SEASONAL_WINDOW = 8
SEASONAL_MIN_HISTORY = 4


def seasonal_baseline_scoring(daily: DataFrame, window: int = SEASONAL_WINDOW,
                              threshold: float = THRESHOLD,
                              min_history: int = SEASONAL_MIN_HISTORY) -> DataFrame:
    """Weekday-aligned scoring: each connector-day against earlier same-weekday rows."""
    scored = score_frame(
        daily.withColumn("_weekday", F.weekday("usage_date")),
        series=("connector", "_weekday"),
        window=window,
        threshold=threshold,
        min_history=min_history,
    )
    return scored.select(*FLAG_COLUMNS)


def warmup_connectors(daily: DataFrame, window: int = WINDOW, min_history: int = MIN_HISTORY) -> DataFrame:
    """Per connector, when its baseline and its score first become defined."""
    frame = score_frame(daily, window=window, min_history=min_history)
    return frame.groupBy("connector").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.when(F.col("_median").isNotNull(), F.col("usage_date"))).alias("first_baseline_date"),
        F.min(F.when(F.col("mad_usd").isNotNull(), F.col("usage_date"))).alias("first_scored_date"),
    ).withColumn("in_warmup", F.col("first_scored_date").isNull())


SENSITIVITY_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0, 5.0, 6.0, 8.0)


def threshold_sensitivity(scored: DataFrame, thresholds: Sequence[float] = SENSITIVITY_THRESHOLDS) -> DataFrame:
    """Flag count, excess and connectors flagged at each candidate threshold.

    One pass: per connector, conditional counts and cent sums for every
    threshold plus the connector's best score (a connector is flagged at ``t``
    exactly when its best score reaches ``t``); then one global sum, unpivoted
    to one row per threshold.
    """
    score = F.col("anomaly_score")
    per_connector_aggs = [F.max(score).alias("_max_score")]
    for i, t in enumerate(thresholds):
        hit = score >= F.lit(float(t))
        per_connector_aggs.append(F.count_if(hit).alias(f"_n{i}"))
        per_connector_aggs.append(F.sum(F.when(hit, cents("excess_cost_usd"))).alias(f"_c{i}"))
    per_connector = scored.groupBy("connector").agg(*per_connector_aggs)
    totals = []
    for i, t in enumerate(thresholds):
        totals.append(F.sum(f"_n{i}").alias(f"_n{i}"))
        totals.append(F.sum(f"_c{i}").alias(f"_c{i}"))
        totals.append(F.count_if(F.col("_max_score") >= F.lit(float(t))).alias(f"_k{i}"))
    overall = per_connector.agg(*totals)
    rows = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("long").alias("flagged_count"),
            r2(F.coalesce(from_cents(F.col(f"_c{i}")), F.lit(0.0))).alias("identified_excess_cost_usd"),
            F.col(f"_k{i}").cast("long").alias("connector_count"),
        )
        for i, t in enumerate(thresholds)
    ]
    return overall.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------------------
# The same rules stated in DuckDB SQL over ``billing_lines``, with DuckDB's
# windowed ``median``; tests compare the operators above with these.


def _scored_sql(value: str, partition: str, order: str, window: int, min_history: int,
                threshold: float, source: str) -> str:
    return f"""
WITH base AS (SELECT * FROM ({source}) AS src WHERE connector IS NOT NULL),
stage1 AS (
    SELECT *,
        count({value}) OVER prior_rows AS prior_count,
        CASE WHEN count({value}) OVER prior_rows >= {min_history}
             THEN median({value}) OVER prior_rows END AS m,
        lag({value}) OVER series AS prior_cost_usd
    FROM base
    WINDOW series AS (PARTITION BY {partition} ORDER BY {order}),
           prior_rows AS (PARTITION BY {partition} ORDER BY {order}
                          ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING)
),
stage2 AS (SELECT *, abs(prior_cost_usd - m) AS residual_usd FROM stage1),
stage3 AS (
    SELECT *,
        CASE WHEN count(residual_usd) OVER spread_rows >= {min_history}
             THEN median(residual_usd) OVER spread_rows END AS mad_usd
    FROM stage2
    WINDOW spread_rows AS (PARTITION BY {partition} ORDER BY {order}
                           ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)
),
stage4 AS (
    SELECT *,
        round_even(m * 100, 0) / 100 + 0.0 AS baseline_cost_usd,
        CASE WHEN {value} IS NULL OR m IS NULL OR mad_usd IS NULL OR mad_usd = 0
                  OR isinf(0.6745 * ({value} - m) / mad_usd) THEN 0.0
             ELSE round_even(0.6745 * ({value} - m) / mad_usd * 100, 0) / 100 + 0.0 END AS anomaly_score,
        CASE WHEN {value} IS NULL OR m IS NULL THEN 0.0
             ELSE round_even(greatest({value} - m, 0) * 100, 0) / 100 + 0.0 END AS excess_cost_usd
    FROM stage3
)
SELECT *, anomaly_score >= {threshold} AS is_anomaly FROM stage4
"""


_SERIES_ORDER = "usage_date, owner NULLS FIRST, environment NULLS FIRST"

SCORED_FRAME_SQL = _scored_sql("total_cost_usd", "connector", _SERIES_ORDER, WINDOW, MIN_HISTORY,
                               THRESHOLD, DAILY_COST_MODEL_SQL)

ANOMALY_SCORING_SQL = f"""
SELECT usage_date, connector, owner, environment, rows_synced, connector_cost_usd,
       warehouse_cost_usd, total_cost_usd, cost_per_million_rows_usd, baseline_cost_usd,
       anomaly_score, is_anomaly, excess_cost_usd
FROM ({SCORED_FRAME_SQL}) AS scored
"""

ROLLING_BASELINE_SQL = f"""
SELECT usage_date, connector, owner, environment, total_cost_usd,
       CAST(prior_count AS INTEGER) AS prior_count, baseline_cost_usd
FROM ({SCORED_FRAME_SQL}) AS scored
"""

LAGGED_RESIDUAL_SQL = f"""
SELECT usage_date, connector, owner, environment, total_cost_usd, prior_cost_usd, residual_usd
FROM ({SCORED_FRAME_SQL}) AS scored
"""

ROLLING_MAD_SQL = f"""
SELECT usage_date, connector, owner, environment, mad_usd FROM ({SCORED_FRAME_SQL}) AS scored
"""

ROBUST_SCORE_SQL = f"""
SELECT usage_date, connector, owner, environment, anomaly_score FROM ({SCORED_FRAME_SQL}) AS scored
"""

EXCESS_COST_SQL = f"""
SELECT usage_date, connector, owner, environment, total_cost_usd, excess_cost_usd
FROM ({SCORED_FRAME_SQL}) AS scored
"""

ANOMALY_FLAGS_SQL = f"""
SELECT usage_date, connector, owner, environment, total_cost_usd, baseline_cost_usd,
       anomaly_score, is_anomaly, excess_cost_usd
FROM ({SCORED_FRAME_SQL}) AS scored
WHERE is_anomaly
"""

ANOMALY_EXPORT_SQL = f"""
SELECT usage_date, owner, environment, rows_synced, connector_cost_usd, warehouse_cost_usd,
       total_cost_usd, cost_per_million_rows_usd, connector, baseline_cost_usd, anomaly_score,
       is_anomaly, excess_cost_usd
FROM ({SCORED_FRAME_SQL}) AS scored
WHERE is_anomaly
ORDER BY connector, usage_date, owner NULLS FIRST, environment NULLS FIRST
"""

MULTI_ENVIRONMENT_SCORING_SQL = f"""
SELECT usage_date, connector, owner, environment, rows_synced, connector_cost_usd,
       warehouse_cost_usd, total_cost_usd, cost_per_million_rows_usd, baseline_cost_usd,
       anomaly_score, is_anomaly, excess_cost_usd
FROM ({_scored_sql("total_cost_usd", "connector, environment", "usage_date, owner NULLS FIRST",
                   WINDOW, MIN_HISTORY, THRESHOLD, DAILY_COST_MODEL_SQL)}) AS scored
"""

UNIT_COST_SCORING_SQL = f"""
SELECT usage_date, connector, owner, environment, cost_per_million_rows_usd,
       baseline_cost_usd AS baseline_unit_cost_usd, anomaly_score AS unit_score, is_anomaly,
       excess_cost_usd AS excess_unit_cost_usd
FROM ({_scored_sql("cost_per_million_rows_usd", "connector", _SERIES_ORDER,
                   WINDOW, MIN_HISTORY, THRESHOLD, DAILY_COST_MODEL_SQL)}) AS scored
"""

SEASONAL_BASELINE_SCORING_SQL = f"""
SELECT usage_date, connector, owner, environment, total_cost_usd, baseline_cost_usd,
       anomaly_score, is_anomaly, excess_cost_usd
FROM ({_scored_sql("total_cost_usd", "connector, isodow(usage_date)", _SERIES_ORDER,
                   SEASONAL_WINDOW, SEASONAL_MIN_HISTORY, THRESHOLD, DAILY_COST_MODEL_SQL)}) AS scored
"""

WARMUP_CONNECTORS_SQL = f"""
SELECT connector, count(*) AS row_count,
       min(usage_date) FILTER (WHERE m IS NOT NULL) AS first_baseline_date,
       min(usage_date) FILTER (WHERE mad_usd IS NOT NULL) AS first_scored_date,
       min(usage_date) FILTER (WHERE mad_usd IS NOT NULL) IS NULL AS in_warmup
FROM ({SCORED_FRAME_SQL}) AS scored
GROUP BY connector
"""

THRESHOLD_SENSITIVITY_SQL = f"""
SELECT t.threshold,
       count(s.connector) AS flagged_count,
       coalesce(round_even(sum(s.excess_cost_usd) * 100, 0) / 100, 0.0) + 0.0 AS identified_excess_cost_usd,
       count(DISTINCT s.connector) AS connector_count
FROM (VALUES (2.0), (2.5), (3.0), (3.5), (4.0), (5.0), (6.0), (8.0)) AS t(threshold)
LEFT JOIN ({SCORED_FRAME_SQL}) AS s ON s.anomaly_score >= t.threshold
GROUP BY t.threshold
"""
