"""Incidents made of neighbouring flagged days, and how well the scorer would catch spikes.

Reviewers judge incidents, not single days, and a connector whose cost is too
noisy for the scorer needs another kind of watch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.rounding import cents, from_cents
from spendlens.operators.anomaly import ANOMALY_FLAGS_SQL, SCORED_FRAME_SQL, THRESHOLD, robust_z, score_frame
from spendlens.operators.generate import DEFAULT_SPIKES

MAX_GAP_DAYS = 3
SPIKE_FACTORS = tuple(sorted(factor for _, _, factor in DEFAULT_SPIKES))


def anomaly_incidents(flags: DataFrame, feedback: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Flagged dates of a connector at most ``max_gap_days`` apart, as one incident with its reviews.

    Verdicts given for any day from an incident's first to its last flagged date
    count; the latest one stands.  Incidents are spread over their calendar days
    to meet the reviews by an equal key: at most ``max_gap_days`` rows a flagged date.
    """
    by_date = flags.groupBy("connector", "usage_date").agg(F.sum(cents("excess_cost_usd")).alias("excess"), F.max("anomaly_score").alias("peak"))
    series = Window.partitionBy("connector").orderBy("usage_date")
    gap = F.date_diff("usage_date", F.lag("usage_date").over(series))
    starts = by_date.withColumn("starts", F.when(gap <= max_gap_days, 0).otherwise(1))
    incidents = (
        starts.withColumn("number", F.sum("starts").over(series))
        .groupBy("connector", "number")
        .agg(
            F.min("usage_date").alias("start_date"),
            F.max("usage_date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("flagged_days"),
            from_cents(F.sum("excess")).alias("excess_usd"),
            F.max("peak").alias("peak_score"),
        )
        .drop("number")
    )
    reviews = feedback.where(F.col("verdict").isNotNull()).groupBy("connector", "usage_date").agg(
        F.max(F.struct("submitted_at", "feedback_id", "verdict")).alias("latest"), F.min("submitted_at").alias("first")
    )
    days = incidents.withColumn("usage_date", F.explode(F.sequence("start_date", "end_date")))
    return (
        days.join(reviews, ["connector", "usage_date"], "left")
        .groupBy(*incidents.columns)
        .agg(F.max("latest")["verdict"].alias("verdict"), F.min("first").alias("first_reviewed_at"))
    )


def spike_recovery_test(daily: DataFrame, factors: Sequence[float] = SPIKE_FACTORS, threshold: float = THRESHOLD) -> DataFrame:
    """The share of planted cost spikes that the scorer flags, per connector and size of spike.

    Every unflagged day with a cost and a defined spread is multiplied by each
    factor in turn, all other days staying as they are.  A day's baseline and
    spread come from the days before it, so its own spike changes only its score
    and one pass tests every day.
    """
    cost = F.col("total_cost_usd")
    tested = score_frame(daily, threshold=threshold).where(~F.col("is_anomaly") & (cost > 0) & F.col("mad_usd").isNotNull())
    caught = [F.count_if(robust_z(cost * factor, F.col("_median"), F.col("mad_usd")) >= threshold) for factor in factors]
    counts = tested.groupBy("connector").agg(F.count(F.lit(1)).alias("tested_rows"), F.array(*caught).alias("caught"))
    return counts.select(
        "connector", "tested_rows", F.explode(F.arrays_zip(F.array(*map(F.lit, factors)).alias("factor"), F.col("caught").alias("caught_rows"))).alias("test")
    ).select("connector", "test.factor", "tested_rows", "test.caught_rows", (F.col("test.caught_rows") / F.col("tested_rows")).alias("recall"))


# The same rules in DuckDB SQL over ``billing_lines`` and ``anomaly_feedback``.
ANOMALY_INCIDENTS_SQL = f"""
WITH flags AS ({ANOMALY_FLAGS_SQL}),
dates AS (SELECT DISTINCT connector, usage_date FROM flags),
gaps AS (SELECT *, usage_date - lag(usage_date) OVER (PARTITION BY connector ORDER BY usage_date) AS gap FROM dates),
numbered AS (
    SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > {MAX_GAP_DAYS}) OVER (PARTITION BY connector ORDER BY usage_date) AS number
    FROM gaps
),
incidents AS (
    SELECT connector, min(usage_date) AS start_date, max(usage_date) AS end_date,
           CAST(count(DISTINCT usage_date) AS INTEGER) AS flagged_days,
           CAST(sum(CAST(excess_cost_usd AS DECIMAL(18, 2))) AS DOUBLE) AS excess_usd, max(anomaly_score) AS peak_score
    FROM numbered JOIN flags USING (connector, usage_date) GROUP BY connector, number
)
SELECT i.*, (SELECT arg_max(verdict, (submitted_at, feedback_id)) FROM anomaly_feedback AS f
             WHERE verdict IS NOT NULL AND f.connector = i.connector AND f.usage_date BETWEEN start_date AND end_date) AS verdict,
       (SELECT min(submitted_at) FROM anomaly_feedback AS f
        WHERE verdict IS NOT NULL AND f.connector = i.connector AND f.usage_date BETWEEN start_date AND end_date) AS first_reviewed_at
FROM incidents AS i
"""

SPIKE_RECOVERY_TEST_SQL = f"""
SELECT connector, CAST(factor AS DOUBLE) AS factor, count(*) AS tested_rows,
       count(*) FILTER (WHERE mad_usd > 0 AND round_even(0.6745 * (total_cost_usd * factor - m) / mad_usd * 100, 0) / 100 >= {THRESHOLD}) AS caught_rows,
       caught_rows / tested_rows AS recall
FROM ({SCORED_FRAME_SQL}) AS scored, unnest({list(SPIKE_FACTORS)}::DOUBLE[]) AS planted(factor)
WHERE NOT is_anomaly AND total_cost_usd > 0 AND mad_usd IS NOT NULL
GROUP BY connector, factor
"""
