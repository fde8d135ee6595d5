"""Billing-line hygiene: re-deliveries, restatements, reconciliation, quarantine.

Billing lines arrive more than once (exact re-deliveries), get restated
(same ``line_id``, later ``exported_at``, new values) and arrive late.  These
operators work on the delivered lines directly.  All of them are single
aggregations with map-side combining or narrow filters, so a connector that
carries a large share of all lines adds work but no hot reducer: the group
keys are line ids, export ids or (connector, resource) pairs, never the
connector alone, except for the per-connector sketches, whose partial
aggregates are merged map-side.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import strict_iso_date, utc_date
from spendlens.functions.rounding import cents, from_cents
from spendlens.functions.stats import nan_to_null
from spendlens.operators.model import daily_cost_model
from spendlens.sources.billing import BILLING_INGEST_SQL, type_billing

LINE_COLUMNS = (
    "line_id",
    "usage_date",
    "connector",
    "owner",
    "environment",
    "rows_synced",
    "connector_cost_usd",
    "warehouse_cost_usd",
    "total_cost_usd",
    "sku",
    "resource",
    "export_id",
    "exported_at",
)
MAX_LAG_DAYS = 3
QUANTILE_ACCURACY = 1000
DISTINCT_RSD = 0.01
#: Bits in the table of repeated keys, 8 MB in all.
REPEAT_PLACES = 1 << 26


def key_places(hashes: DataFrame) -> DataFrame:
    """The keys with these hashes (column ``_hash``) as a table of at most ``REPEAT_PLACES`` bits, 64 a row."""
    return (
        hashes.select(F.pmod("_hash", F.lit(REPEAT_PLACES)).alias("_place"))
        .groupBy(F.shiftright("_place", 6).alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")).alias("_bits"))
    )


def split_by_places(rows: DataFrame, places: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``keys`` are surely not among those of ``places``, and the rest; none are shuffled.

    Keys that share a bit with one of ``places`` also go to the rest.
    """
    placed = rows.withColumn("_place", F.pmod(F.xxhash64(*keys), F.lit(REPEAT_PLACES)))
    marked = placed.join(F.broadcast(places), F.shiftright("_place", 6) == F.col("_word"), "left")
    among = F.coalesce(F.getbit("_bits", (F.col("_place") % 64).cast("int")) == 1, F.lit(False))
    return marked.where(~among).select(*rows.columns), marked.where(among).select(*rows.columns)


def repeated_places(lines: DataFrame, *keys: str) -> DataFrame:
    """The places of ``keys`` that more than one line has.  Only a hash of the keys is shuffled."""
    hashed = lines.select(F.xxhash64(*keys).alias("_hash")).repartition("_hash")
    return key_places(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))


def split_repeated(lines: DataFrame, *keys: str, repeats: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Lines whose ``keys`` no other line has, and the rest.

    Few lines are delivered again, so the first part is nearly everything, and it
    stays where it was read.  The rest may hold lines that are alone, but the first
    part holds no line that is not.  ``repeats`` are the :func:`repeated_places` of
    these lines or of more, for callers that split several times.
    """
    return split_by_places(lines, repeated_places(lines, *keys) if repeats is None else repeats, *keys)


def line_dedup(lines: DataFrame) -> DataFrame:
    """One copy of each distinct complete row; restated versions all stay.

    NULL equals NULL and NaN equals NaN, as grouping keys compare them.  Whole
    rows are compared only among lines with the same id and delivery time.
    """
    once, repeated = split_repeated(lines.select(*LINE_COLUMNS), "line_id", "exported_at")
    return once.unionByName(repeated.distinct())


def line_latest_version(lines: DataFrame, columns=LINE_COLUMNS, repeats: DataFrame | None = None) -> DataFrame:
    """The latest delivered version of every line id.

    The maximum of ``struct(exported_at, ...)`` per line id picks the latest
    delivery and, among copies, a deterministic one.  Ids rarely repeat, and
    lines whose id occurs once are not shuffled.  Only
    ``columns`` travel through the shuffle, so a caller that needs a few
    columns does not move long text it will drop.  ``repeats`` is as in
    :func:`split_repeated`, by line id.
    """
    rest = [c for c in columns if c not in ("line_id", "exported_at")]
    once, repeated = split_repeated(lines.select("line_id", "exported_at", *rest), "line_id", repeats=repeats)
    latest = repeated.repartition("line_id").groupBy("line_id").agg(F.max(F.struct("exported_at", *rest)).alias("_v"))
    latest = latest.select(*[F.col("line_id") if c == "line_id" else F.col(f"_v.{c}").alias(c) for c in columns])
    return once.select(*columns).unionByName(latest)


# The columns the daily model reads from a line, with its identity.
MODEL_LINE_COLUMNS = (
    "line_id",
    "usage_date",
    "connector",
    "owner",
    "environment",
    "rows_synced",
    "connector_cost_usd",
    "warehouse_cost_usd",
    "total_cost_usd",
    "exported_at",
)


def daily_cost_current(lines: DataFrame, repeats: DataFrame | None = None) -> DataFrame:
    """The daily cost model over the current version of each line.

    Copies of a line are identical by the table's promise, so carrying only
    the model's columns through the latest-version shuffle gives the same
    rows as carrying all of them.
    """
    return daily_cost_model(type_billing(line_latest_version(lines, MODEL_LINE_COLUMNS, repeats)))


def _is_missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def cost_reconciliation(lines: DataFrame) -> DataFrame:
    """Lines whose total is missing or more than one cent off its two parts."""
    gap = cents("total_cost_usd") - cents("connector_cost_usd") - cents("warehouse_cost_usd")
    missing = _is_missing(F.col("total_cost_usd"))
    checked = lines.select(
        "line_id",
        "exported_at",
        "usage_date",
        "connector",
        "connector_cost_usd",
        "warehouse_cost_usd",
        "total_cost_usd",
        (F.col("connector_cost_usd") + F.col("warehouse_cost_usd")).alias("parts_usd"),
        F.when(~missing, gap).alias("gap_cents"),
        F.when(missing, F.lit("missing_total")).when(F.abs(gap) > 1, F.lit("gap")).alias("reason"),
    )
    return checked.where(F.col("reason").isNotNull())


def quarantine_reason(lines: DataFrame) -> Column:
    """The first rule a line breaks, or NULL for a valid line."""
    total = F.col("total_cost_usd")
    return (
        F.when(strict_iso_date("usage_date").isNull(), F.lit("invalid_date"))
        .when(F.col("connector").isNull(), F.lit("missing_connector"))
        .when(_is_missing(total), F.lit("missing_total"))
        .when(total < 0, F.lit("negative_total"))
    )


def bad_row_quarantine(lines: DataFrame) -> DataFrame:
    """Every delivered line with its validity and the first rule it breaks."""
    reason = quarantine_reason(lines)
    return lines.select(
        "line_id",
        "exported_at",
        "usage_date",
        "connector",
        "total_cost_usd",
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
    )


def with_verdict(lines: DataFrame) -> DataFrame:
    """Lines (all columns) with ``is_valid`` and the ``reason`` of those that are not."""
    tagged = lines.withColumn("reason", quarantine_reason(lines))
    return tagged.withColumn("is_valid", F.col("reason").isNull())


def export_reconciliation(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Declared against delivered line counts per export, including unlisted exports."""
    delivered = lines.groupBy("export_id").agg(F.count(F.lit(1)).alias("delivered_rows"))
    listed = batches.select("export_id", "source_file", "exported_at", "declared_rows", F.lit(True).alias("_listed"))
    joined = listed.join(delivered, "export_id", "full_outer")
    got = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("long")
    declared = F.col("declared_rows")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(got == declared, F.lit("complete"))
        .when(got < declared, F.lit("short"))
        .otherwise(F.lit("over"))
    )
    return joined.select(
        "export_id",
        "source_file",
        "exported_at",
        "declared_rows",
        got.alias("delivered_rows"),
        (declared - got).alias("missing_rows"),
        status.alias("status"),
    )


def late_line_report(lines: DataFrame, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Connector-days with lines delivered more than ``max_lag_days`` after the usage day."""
    day = strict_iso_date("usage_date")
    lag = F.datediff(utc_date("exported_at"), day)
    late = (
        lines.select(
            day.alias("usage_date"),
            "connector",
            lag.alias("_lag"),
            nan_to_null("total_cost_usd").alias("_total"),
            "exported_at",
        )
        .where(F.col("usage_date").isNotNull() & F.col("connector").isNotNull() & (F.col("_lag") > max_lag_days))
    )
    return late.groupBy("usage_date", "connector").agg(
        F.count(F.lit(1)).alias("late_lines"),
        from_cents(F.coalesce(F.sum(cents("_total")), F.lit(0))).alias("late_cost_usd"),
        F.max("_lag").cast("int").alias("max_lag_days_seen"),
        F.min("exported_at").alias("first_late_export"),
    )


LAG_PERCENTS = (50, 90, 95, 99)


def export_lag_profile(lines: DataFrame, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Per connector, how many days after the usage day its lines arrive.

    Percentiles are exact: the least lag that covers so many percent of the lines.
    Lines are first counted by connector and lag, so a connector's profile comes
    from one row per different lag, however many lines it has.
    """
    lag = F.datediff(utc_date("exported_at"), strict_iso_date("usage_date"))
    counts = lines.where(F.col("connector").isNotNull() & lag.isNotNull()).groupBy("connector", lag.alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy("connector")
    reached = counts.select(
        "*",
        F.sum("n").over(everything).alias("lines"),
        F.sum("n").over(everything.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
    )
    return reached.groupBy("connector").agg(
        F.sum("n").alias("line_count"),
        F.min("lag").alias("min_lag_days"),
        *[F.min(F.when(100 * F.col("upto") >= p * F.col("lines"), F.col("lag"))).alias(f"p{p}_lag_days") for p in LAG_PERCENTS],
        F.max("lag").alias("max_lag_days"),
        F.sum(F.when(F.col("lag") > max_lag_days, F.col("n")).otherwise(0)).alias("late_lines"),
    )


def resource_cost_rollup(lines: DataFrame) -> DataFrame:
    """All-time spend and volume per (connector, resource), straight from the lines."""
    return lines.groupBy("connector", "resource").agg(
        F.count(F.lit(1)).alias("line_count"),
        from_cents(F.coalesce(F.sum(cents(nan_to_null("total_cost_usd"))), F.lit(0))).alias("total_cost_usd"),
        F.sum("rows_synced").alias("rows_synced"),
    )


def approx_line_cost_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line cost per connector.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    very large connector is summarised map-side; its rank error is at most
    ``1 / accuracy``.
    """
    costs = lines.where(F.col("connector").isNotNull() & ~_is_missing(F.col("total_cost_usd")))
    q = F.percentile_approx("total_cost_usd", [0.5, 0.9, 0.99], accuracy)
    return costs.groupBy("connector").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q")).select(
        "connector",
        "line_count",
        F.col("_q")[0].alias("p50_usd"),
        F.col("_q")[1].alias("p90_usd"),
        F.col("_q")[2].alias("p99_usd"),
    )


def approx_distinct_resources(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct resources per connector (HyperLogLog++), exact line count."""
    return lines.groupBy("connector").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("resource", rsd).alias("distinct_resources_approx"),
    )


def exported_before(cutoff: datetime) -> Column:
    """Lines delivered strictly before ``cutoff`` (an aware or UTC datetime)."""
    moment = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=timezone.utc)
    return F.unix_micros(F.col("exported_at")) < F.lit(int(moment.timestamp() * 1_000_000))


# ---------------------------------------------------------------------------
# DuckDB statements of the same rules over ``billing_lines``.

LINE_DEDUP_SQL = "SELECT DISTINCT * FROM billing_lines"

_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY exported_at DESC) AS rn FROM billing_lines
) AS v WHERE rn = 1
"""
LINE_LATEST_VERSION_SQL = _LATEST_SQL



def current_lines_sql(source: str) -> str:
    """DuckDB typed lines of the latest version of each line of ``source``."""
    latest = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY exported_at DESC) AS rn FROM {source} AS src
) AS v WHERE rn = 1
"""
    return BILLING_INGEST_SQL.replace("FROM billing_lines", f"FROM ({latest}) AS latest")


def daily_current_sql(source: str) -> str:
    """DuckDB daily model over the latest version of each line of ``source``."""
    typed = current_lines_sql(source)
    return f"""
SELECT usage_date, connector, owner, environment,
       SUM(rows_synced) AS rows_synced,
       CAST(ROUND(SUM(CAST(connector_cost_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS connector_cost_usd,
       CAST(ROUND(SUM(CAST(warehouse_cost_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS warehouse_cost_usd,
       CAST(ROUND(SUM(CAST(total_cost_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_cost_usd,
       ROUND(CAST(SUM(CAST(total_cost_usd AS DECIMAL(18, 2))) AS DOUBLE)
             / NULLIF(SUM(rows_synced), 0) * 1000000, 2) AS cost_per_million_rows_usd
FROM ({typed}) AS typed
WHERE usage_date IS NOT NULL
GROUP BY usage_date, connector, owner, environment
"""


DAILY_COST_CURRENT_SQL = daily_current_sql("billing_lines")

COST_RECONCILIATION_SQL = """
WITH c AS (
    SELECT *, CASE WHEN NOT isnan(total_cost_usd)
                   THEN CAST(round(total_cost_usd * 100) AS BIGINT) END
              - CAST(round(connector_cost_usd * 100) AS BIGINT)
              - CAST(round(warehouse_cost_usd * 100) AS BIGINT) AS gap,
           total_cost_usd IS NULL OR isnan(total_cost_usd) AS missing
    FROM billing_lines
)
SELECT line_id, exported_at, usage_date, connector, connector_cost_usd, warehouse_cost_usd, total_cost_usd,
       connector_cost_usd + warehouse_cost_usd AS parts_usd,
       CASE WHEN missing THEN NULL ELSE gap END AS gap_cents,
       CASE WHEN missing THEN 'missing_total' ELSE 'gap' END AS reason
FROM c WHERE missing OR abs(gap) > 1
"""

BAD_ROW_QUARANTINE_SQL = """
WITH r AS (
    SELECT *, CASE
        WHEN NOT coalesce(regexp_full_match(usage_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
             OR try_strptime(usage_date, '%Y-%m-%d') IS NULL THEN 'invalid_date'
        WHEN connector IS NULL THEN 'missing_connector'
        WHEN total_cost_usd IS NULL OR isnan(total_cost_usd) THEN 'missing_total'
        WHEN total_cost_usd < 0 THEN 'negative_total' END AS reason
    FROM billing_lines
)
SELECT line_id, exported_at, usage_date, connector, total_cost_usd, reason IS NULL AS is_valid, reason FROM r
"""

EXPORT_RECONCILIATION_SQL = """
WITH d AS (SELECT export_id, count(*) AS delivered_rows FROM billing_lines GROUP BY export_id)
SELECT coalesce(b.export_id, d.export_id) AS export_id, b.source_file, b.exported_at, b.declared_rows,
       coalesce(d.delivered_rows, 0) AS delivered_rows,
       b.declared_rows - coalesce(d.delivered_rows, 0) AS missing_rows,
       CASE WHEN b.export_id IS NULL THEN 'unlisted'
            WHEN coalesce(d.delivered_rows, 0) = b.declared_rows THEN 'complete'
            WHEN coalesce(d.delivered_rows, 0) < b.declared_rows THEN 'short' ELSE 'over' END AS status
FROM export_batches AS b FULL OUTER JOIN d ON b.export_id = d.export_id
"""

LATE_LINE_REPORT_SQL = f"""
WITH t AS (
    SELECT CASE WHEN regexp_full_match(usage_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(usage_date, '%Y-%m-%d') AS DATE) END AS usage_date,
           connector, CASE WHEN isnan(total_cost_usd) THEN NULL ELSE total_cost_usd END AS total_cost_usd,
           exported_at
    FROM billing_lines
),
l AS (
    SELECT *, CAST(timezone('UTC', exported_at) AS DATE) - usage_date AS lag_days FROM t
    WHERE usage_date IS NOT NULL AND connector IS NOT NULL
)
SELECT usage_date, connector, count(*) AS late_lines, coalesce(sum(total_cost_usd), 0.0) AS late_cost_usd,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days_seen, min(exported_at) AS first_late_export
FROM l WHERE lag_days > {MAX_LAG_DAYS} GROUP BY usage_date, connector
"""

EXPORT_LAG_PROFILE_SQL = f"""
WITH t AS (
    SELECT connector, CAST(timezone('UTC', exported_at) AS DATE)
        - CASE WHEN regexp_full_match(usage_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
               THEN CAST(try_strptime(usage_date, '%Y-%m-%d') AS DATE) END AS lag
    FROM billing_lines
)
SELECT connector, count(*) AS line_count, CAST(min(lag) AS INTEGER) AS min_lag_days,
       {", ".join(f"CAST(quantile_disc(lag, {p / 100}) AS INTEGER) AS p{p}_lag_days" for p in LAG_PERCENTS)},
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (lag > {MAX_LAG_DAYS}) AS late_lines
FROM t WHERE connector IS NOT NULL AND lag IS NOT NULL GROUP BY connector
"""

RESOURCE_COST_ROLLUP_SQL = """
SELECT connector, resource, count(*) AS line_count,
       coalesce(sum(CASE WHEN isnan(total_cost_usd) THEN NULL ELSE total_cost_usd END), 0.0) AS total_cost_usd,
       sum(rows_synced) AS rows_synced
FROM billing_lines GROUP BY connector, resource
"""
