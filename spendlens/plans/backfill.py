"""Merge late deliveries and restatements into a stored daily cost table.

The stored table ``S`` is the daily model over the current version of every
line delivered before a cutoff; the batch ``B`` is everything delivered at or
after it.  A daily key is *touched* when a batch line, or an earlier version
of a batch line's id, falls in it.  Only touched keys are recomputed, and
only from the lines that may fall in one:

1. touched keys = keys of batch lines and of earlier versions of their ids;
2. the latest version of every line (only ids that occur again are shuffled);
3. the daily model of the versions that may have a touched key, restricted to touched keys.

Ids that occur again are sought once, and all steps use the same table of them.
Likewise only stored rows that may have a touched key are joined with the changes.

The stored table is never rewritten.  The touched keys go to a table of changes
beside it, with their new values or a mark that no lines are left; the merged
table is the stored rows without the touched keys, and the changes that still
have lines.  Re-applying the same batch gives the same table.  Keys compare
NULL-safely.  Rescoring after the merge is limited to the connectors whose
series contain a touched key, since series never interact.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import strict_iso_date
from spendlens.operators import anomaly
from spendlens.operators.lines import (
    MODEL_LINE_COLUMNS,
    daily_cost_current,
    exported_before,
    key_places,
    line_latest_version,
    repeated_places,
    split_by_places,
    split_repeated,
)
from spendlens.operators.model import DAILY_COLUMNS, DAILY_KEYS, daily_cost_model
from spendlens.sources import sinks
from spendlens.sources.billing import type_billing

BACKFILL_CUTOFF = datetime(2026, 7, 1, tzinfo=timezone.utc)
VALUE_COLUMNS = tuple(c for c in DAILY_COLUMNS if c not in DAILY_KEYS)
SCORE_COLUMNS = ("baseline_cost_usd", "anomaly_score", "is_anomaly", "excess_cost_usd")


def _prefixed(df: DataFrame, prefix: str, cols) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def _keys_match(left: DataFrame, prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(F.col(prefix + k)) for k in DAILY_KEYS])


def _semi(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    right = _prefixed(keys, "_k_", DAILY_KEYS)
    return df.join(right, _keys_match(df, "_k_"), how)


def _split_touched(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose daily key is surely not among ``keys``, and the rest."""
    return split_by_places(rows, key_places(keys.select(F.xxhash64(*DAILY_KEYS).alias("_hash"))), *DAILY_KEYS)


def _line_keys(lines: DataFrame) -> DataFrame:
    """``line_id`` with the daily key of each delivered line that has a valid date."""
    return lines.select(
        "line_id",
        strict_iso_date("usage_date").alias("usage_date"),
        "connector",
        "owner",
        "environment",
    ).where(F.col("usage_date").isNotNull())


def touched_keys(history: DataFrame, batch: DataFrame, repeats: DataFrame | None = None) -> DataFrame:
    """Daily keys of batch lines and of earlier versions of the batch's line ids.

    ``repeats``, here and below, are the places of line ids that occur again, if known.
    """
    columns = ("line_id", *DAILY_KEYS)
    both = history.select(*columns, F.lit(False).alias("_late")).unionByName(batch.select(*columns, F.lit(True).alias("_late")))
    _, again = split_repeated(both, "line_id", repeats=repeats)
    earlier = again.where(~F.col("_late")).join(again.where("_late").select("line_id").distinct(), "line_id", "left_semi")
    return _line_keys(batch).unionByName(_line_keys(earlier)).select(*DAILY_KEYS).distinct()


def recompute_touched(history: DataFrame, batch: DataFrame, keys: DataFrame, repeats: DataFrame | None = None) -> DataFrame:
    """Daily rows of the touched keys from the current version of every line."""
    current = type_billing(line_latest_version(history.unionByName(batch), MODEL_LINE_COLUMNS, repeats))
    _, near = _split_touched(current, keys)
    return _semi(daily_cost_model(near), keys)


def backfill_changes(stored: DataFrame, history: DataFrame, batch: DataFrame, keys: DataFrame,
                     repeats: DataFrame | None = None) -> DataFrame:
    """One row per touched key: its new values, whether it lost all its lines (``deleted``) and whether it ``changed``."""
    fresh = _prefixed(recompute_touched(history, batch, keys, repeats), "_f_", DAILY_COLUMNS)
    _, near = _split_touched(stored, keys)
    before = _prefixed(near, "_s_", DAILY_COLUMNS)
    compared = keys.join(fresh, _keys_match(keys, "_f_"), "left").join(before, _keys_match(keys, "_s_"), "left")
    differs = reduce(lambda a, b: a | b, [~F.col("_f_" + c).eqNullSafe(F.col("_s_" + c)) for c in DAILY_COLUMNS])
    return compared.select(
        *[keys[k] for k in DAILY_KEYS],
        *[F.col("_f_" + c).alias(c) for c in VALUE_COLUMNS],
        F.col("_f_usage_date").isNull().alias("deleted"),
        differs.alias("changed"),
    )


def merged_table(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored table with the changes applied, and whether each row changed."""
    apart, near = _split_touched(stored.select(*DAILY_COLUMNS), changes)
    kept = apart.unionByName(_semi(near, changes, "left_anti")).withColumn("changed", F.lit(False))
    return kept.unionByName(changes.where(~F.col("deleted")).drop("deleted"))


def backfill_merge(spark: SparkSession, lines: DataFrame, store_dir: str,
                   cutoff: datetime = BACKFILL_CUTOFF) -> DataFrame:
    """Write the stored table as of ``cutoff``, then the changes that later deliveries make to it.

    Returns the merged table (with ``changed``).
    """
    root = store_dir.rstrip("/")
    repeats = sinks.new_table(repeated_places(lines, "line_id"), f"{root}/repeats")
    sinks.write_table(daily_cost_current(lines.where(exported_before(cutoff)), repeats), f"{root}/stored")
    return apply_backfill(spark, lines, root, cutoff, repeats)


def apply_backfill(spark: SparkSession, lines: DataFrame, store_dir: str,
                   cutoff: datetime = BACKFILL_CUTOFF, repeats: DataFrame | None = None) -> DataFrame:
    """Write the changes beside the table stored in ``store_dir`` and return the merged table."""
    root = store_dir.rstrip("/")
    if repeats is None:
        repeats = sinks.new_table(repeated_places(lines, "line_id"), f"{root}/repeats")
    history = lines.where(exported_before(cutoff))
    batch = lines.where(~exported_before(cutoff))
    stored = sinks.read_written_table(spark, f"{root}/stored")
    sinks.write_table(touched_keys(history, batch, repeats), f"{root}/touched")
    keys = sinks.read_written_table(spark, f"{root}/touched")
    sinks.write_table(backfill_changes(stored, history, batch, keys, repeats), f"{root}/changes")
    return merged_table(stored, sinks.read_written_table(spark, f"{root}/changes"))


def rescore_changes(stored: DataFrame, merged: DataFrame, keys: DataFrame) -> DataFrame:
    """Daily keys whose baseline, score, flag or excess differ after the merge."""
    connectors = keys.where(F.col("connector").isNotNull()).select("connector").distinct()
    before = anomaly.anomaly_scoring(stored.select(*DAILY_COLUMNS).join(connectors, "connector", "left_semi"))
    after = anomaly.anomaly_scoring(merged.select(*DAILY_COLUMNS).join(connectors, "connector", "left_semi"))
    b = _prefixed(before, "_b_", DAILY_KEYS + SCORE_COLUMNS)
    a = _prefixed(after, "_a_", DAILY_KEYS + SCORE_COLUMNS)
    joined = b.join(a, reduce(lambda x, y: x & y, [F.col("_b_" + k).eqNullSafe(F.col("_a_" + k)) for k in DAILY_KEYS]),
                    "full_outer")
    one_side = F.col("_b_usage_date").isNull() | F.col("_a_usage_date").isNull()
    differs = reduce(lambda x, y: x | y, [~F.col("_b_" + c).eqNullSafe(F.col("_a_" + c)) for c in SCORE_COLUMNS])
    key_cols = [F.coalesce(F.col("_a_" + k), F.col("_b_" + k)).alias(k) for k in DAILY_KEYS]
    return joined.where(one_side | differs).select(
        *key_cols,
        F.col("_b_anomaly_score").alias("score_before"),
        F.col("_a_anomaly_score").alias("score_after"),
        F.col("_b_is_anomaly").alias("flag_before"),
        F.col("_a_is_anomaly").alias("flag_after"),
        F.col("_b_excess_cost_usd").alias("excess_before"),
        F.col("_a_excess_cost_usd").alias("excess_after"),
        F.col("_b_baseline_cost_usd").alias("baseline_before"),
        F.col("_a_baseline_cost_usd").alias("baseline_after"),
    )


def rescore_after_backfill(spark: SparkSession, lines: DataFrame, store_dir: str,
                           cutoff: datetime = BACKFILL_CUTOFF) -> DataFrame:
    """Merge the batch as :func:`backfill_merge` does and report the score changes."""
    merged = backfill_merge(spark, lines, store_dir, cutoff)
    stored = sinks.read_written_table(spark, f"{store_dir.rstrip('/')}/stored")
    keys = sinks.read_written_table(spark, f"{store_dir.rstrip('/')}/touched")
    return rescore_changes(stored, merged.drop("changed"), keys)


# ---------------------------------------------------------------------------
# DuckDB statements: the merged table equals the current-version model over
# all lines; score changes compare the scorer on both tables.

def _backfill_sql():
    from spendlens.operators.anomaly import _SERIES_ORDER, _scored_sql
    from spendlens.operators.lines import daily_current_sql

    cutoff = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
    stored = daily_current_sql(f"(SELECT * FROM billing_lines WHERE exported_at < {cutoff})")
    merged = daily_current_sql("billing_lines")
    same_key = " AND ".join(f"m.{k} IS NOT DISTINCT FROM s.{k}" for k in DAILY_KEYS)
    differs = " OR ".join(f"m.{c} IS DISTINCT FROM s.{c}" for c in VALUE_COLUMNS)
    merge_sql = f"""
SELECT m.*, (s.usage_date IS NULL OR {differs}) AS changed
FROM ({merged}) AS m LEFT JOIN ({stored}) AS s ON {same_key}
"""
    before = _scored_sql("total_cost_usd", "connector", _SERIES_ORDER, anomaly.WINDOW, anomaly.MIN_HISTORY,
                         anomaly.THRESHOLD, stored)
    after = _scored_sql("total_cost_usd", "connector", _SERIES_ORDER, anomaly.WINDOW, anomaly.MIN_HISTORY,
                        anomaly.THRESHOLD, merged)
    key_eq = " AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in DAILY_KEYS)
    score_diff = " OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in SCORE_COLUMNS)
    keys = ", ".join(f"coalesce(a.{k}, b.{k}) AS {k}" for k in DAILY_KEYS)
    rescore_sql = f"""
SELECT {keys},
       b.anomaly_score AS score_before, a.anomaly_score AS score_after,
       b.is_anomaly AS flag_before, a.is_anomaly AS flag_after,
       b.excess_cost_usd AS excess_before, a.excess_cost_usd AS excess_after,
       b.baseline_cost_usd AS baseline_before, a.baseline_cost_usd AS baseline_after
FROM ({before}) AS b FULL OUTER JOIN ({after}) AS a ON {key_eq}
WHERE b.usage_date IS NULL OR a.usage_date IS NULL OR {score_diff}
"""
    return merge_sql, rescore_sql


BACKFILL_MERGE_SQL, RESCORE_AFTER_BACKFILL_SQL = _backfill_sql()
