"""Reviewer verdicts on flagged connector-days.

Several verdicts, possibly conflicting, can exist for one connector-day.  The
current verdict is the latest non-blank one; the comparison with the scorer's
flags is a join at connector-day grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.anomaly import SCORED_FRAME_SQL


def feedback_latest(feedback: DataFrame) -> DataFrame:
    """Current verdict per (connector, usage_date), with counts and disagreement."""
    verdict = F.col("verdict")
    latest = F.max(F.when(verdict.isNotNull(), F.struct("submitted_at", "feedback_id", "verdict")))
    return feedback.groupBy("connector", "usage_date").agg(
        latest["verdict"].alias("verdict"),
        F.count(F.lit(1)).alias("feedback_count"),
        (F.count_distinct(verdict) > 1).alias("conflicting"),
        F.max("submitted_at").alias("last_submitted_at"),
    )


def day_flags(scored: DataFrame) -> DataFrame:
    """Per scored connector-day, whether any of its rows is flagged."""
    return scored.groupBy("connector", "usage_date").agg(F.max("is_anomaly").alias("flagged"))


def feedback_precision(latest: DataFrame, scored: DataFrame) -> DataFrame:
    """Connector-days counted by (flagged, current verdict)."""
    joined = latest.join(day_flags(scored), ["connector", "usage_date"], "left")
    return joined.groupBy("flagged", "verdict").agg(F.count(F.lit(1)).alias("day_count"))


FEEDBACK_LATEST_SQL = """
SELECT connector, usage_date,
       arg_max(verdict, (submitted_at, feedback_id)) FILTER (WHERE verdict IS NOT NULL) AS verdict,
       count(*) AS feedback_count, count(DISTINCT verdict) > 1 AS conflicting,
       max(submitted_at) AS last_submitted_at
FROM anomaly_feedback GROUP BY connector, usage_date
"""

FEEDBACK_PRECISION_SQL = f"""
WITH l AS ({FEEDBACK_LATEST_SQL}),
f AS (SELECT connector, usage_date, bool_or(is_anomaly) AS flagged FROM ({SCORED_FRAME_SQL}) AS s
      GROUP BY connector, usage_date)
SELECT f.flagged, l.verdict, count(*) AS day_count
FROM l LEFT JOIN f ON f.connector = l.connector AND f.usage_date = l.usage_date
GROUP BY f.flagged, l.verdict
"""


def reviewer_agreement(feedback: DataFrame) -> DataFrame:
    """Per reviewer: how often their non-blank verdicts equal the connector-day's
    current verdict, to weigh labels before training on them."""
    latest = feedback_latest(feedback).select(
        "connector", "usage_date", F.col("verdict").alias("_current")
    )
    given = feedback.where(F.col("verdict").isNotNull()).join(latest, ["connector", "usage_date"])
    agreed = F.col("verdict") == F.col("_current")
    return given.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("verdict_count"),
        F.count_if(agreed).alias("agreed_count"),
        (F.count_if(agreed) / F.count(F.lit(1))).alias("agreement_rate"),
        F.count_distinct("connector", "usage_date").alias("days_reviewed"),
        F.max("submitted_at").alias("last_submitted_at"),
    )


REVIEWER_AGREEMENT_SQL = f"""
WITH l AS ({FEEDBACK_LATEST_SQL})
SELECT f.reviewer, count(*) AS verdict_count, count(*) FILTER (WHERE f.verdict = l.verdict) AS agreed_count,
       (count(*) FILTER (WHERE f.verdict = l.verdict)) / count(*) AS agreement_rate,
       count(DISTINCT (f.connector, f.usage_date)) AS days_reviewed, max(f.submitted_at) AS last_submitted_at
FROM anomaly_feedback AS f JOIN l ON l.connector = f.connector AND l.usage_date = f.usage_date
WHERE f.verdict IS NOT NULL
GROUP BY f.reviewer
"""
