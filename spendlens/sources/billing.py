"""Billing line scans, typing by column name, and validation.

Billing arrives as delivered lines (Parquet or headered CSV).  Columns are
bound by name, never by position, so exports with reordered or extra columns
read the same.  Validation follows three rules, checked in order, and the
first failure stops the run: required columns present, at least one line, no
negative line total.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.dates import strict_iso_date
from spendlens.functions.stats import nan_to_null

# Columns a billing export must carry for the cost jobs (environment is only
# needed by the daily model, which checks it itself).
REQUIRED_COLUMNS = (
    "usage_date",
    "connector",
    "owner",
    "rows_synced",
    "connector_cost_usd",
    "warehouse_cost_usd",
    "total_cost_usd",
)

# The typed billing row, in output order.
MODEL_COLUMNS = (
    ("usage_date", T.DateType()),
    ("connector", T.StringType()),
    ("owner", T.StringType()),
    ("environment", T.StringType()),
    ("rows_synced", T.LongType()),
    ("connector_cost_usd", T.DoubleType()),
    ("warehouse_cost_usd", T.DoubleType()),
    ("total_cost_usd", T.DoubleType()),
)

# Every column of a delivered billing line.
BILLING_LINE_COLUMNS = (
    ("line_id", T.LongType()),
    ("usage_date", T.StringType()),
    ("connector", T.StringType()),
    ("owner", T.StringType()),
    ("environment", T.StringType()),
    ("rows_synced", T.LongType()),
    ("connector_cost_usd", T.DoubleType()),
    ("warehouse_cost_usd", T.DoubleType()),
    ("total_cost_usd", T.DoubleType()),
    ("sku", T.StringType()),
    ("resource", T.StringType()),
    ("export_id", T.LongType()),
    ("exported_at", T.TimestampType()),
)

MISSING_COLUMNS_PREFIX = "Missing required columns: "
EMPTY_INPUT_MESSAGE = "Input data is empty"
NEGATIVE_COST_MESSAGE = "Costs must be non-negative"
INFINITE_COST_MESSAGE = "Costs must be finite"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_billing_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Delivered billing lines as stored.

    CSV is read by each file's own header, with every field as text; see
    :func:`spendlens.sources.deliveries.read_delivered_csv`.
    """
    if fmt == "csv":
        from spendlens.sources.deliveries import read_delivered_csv

        return read_delivered_csv(spark, path)
    return spark.read.format(fmt).load(path)


def missing_columns(columns: Iterable[str], required: Iterable[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``columns``, sorted; names compare exactly."""
    present = set(columns)
    return sorted(set(required) - present)


def missing_columns_message(missing: Iterable[str]) -> str:
    return MISSING_COLUMNS_PREFIX + ", ".join(sorted(missing))


def _typed(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    source = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.DateType):
        if isinstance(source, T.DateType):
            return col
        if isinstance(source, (T.TimestampType, T.TimestampNTZType)):
            return F.to_date(col)
        return strict_iso_date(col.cast("string"))
    if isinstance(dtype, T.DoubleType):
        cast = col if isinstance(source, T.DoubleType) else col.try_cast("double")
        return nan_to_null(cast)
    if source == dtype:
        return col
    if isinstance(dtype, T.LongType):
        # A whole number may be written as 10.0, as exports with blanks do.
        number = col.try_cast("decimal(38,6)")
        return F.coalesce(col.try_cast(dtype), F.when(number == F.floor(number), number.try_cast(dtype)))
    return col.try_cast(dtype)


def type_billing(raw: DataFrame, *also: str) -> DataFrame:
    """Bind the model columns by name and type them.

    ``usage_date`` becomes a date only for exact ``YYYY-MM-DD`` text naming a
    real day, NaN costs become NULL, text is kept exactly.  Absent columns
    stay absent so later steps can name them; other columns are dropped,
    except those named in ``also``, which come first and unchanged.
    """
    present = set(raw.columns)
    cols = [_typed(raw, name, dtype).alias(name) for name, dtype in MODEL_COLUMNS if name in present]
    return raw.select(*also, *cols)


def require_columns(typed: DataFrame) -> None:
    """Raise ``ValueError`` naming the required columns that are missing."""
    missing = missing_columns(typed.columns)
    if missing:
        raise ValueError(missing_columns_message(missing))


def require_valid(typed: DataFrame, finite: Iterable[str] = ("total_cost_usd",)) -> None:
    """Raise ``ValueError`` at the first broken rule: columns, emptiness, sign.

    The columns ``finite`` may hold no infinite amount.  Runs one aggregation
    over these and the total, so the scan reads no other columns.
    """
    require_columns(typed)
    infinite = reduce(lambda a, b: a | b, [F.coalesce(F.abs(c) == float("inf"), F.lit(False)) for c in finite])
    row = typed.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("total_cost_usd") < 0).alias("negative"),
        F.count_if(infinite).alias("infinite"),
    ).first()
    if row["n"] == 0:
        raise ValueError(EMPTY_INPUT_MESSAGE)
    if row["infinite"] > 0:
        raise ValueError(INFINITE_COST_MESSAGE)
    if row["negative"] > 0:
        raise ValueError(NEGATIVE_COST_MESSAGE)


def ingest_billing(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Typed billing rows, validated first unless ``validate`` is false."""
    typed = type_billing(raw)
    if validate:
        require_valid(typed)
    return typed


def required_columns_check(raw: DataFrame) -> DataFrame:
    """One row per missing required column, with the validation message.

    Reads only the schema; no rows are scanned.
    """
    spark = raw.sparkSession
    missing = missing_columns(raw.columns)
    message = missing_columns_message(missing)
    schema = "missing_column string, message string"
    return spark.createDataFrame([(name, message) for name in missing], schema)


def billing_checks(raw: DataFrame) -> DataFrame:
    """One row of validation counts over all delivered lines.

    Unlike :func:`require_valid` it never stops early, so a run can report
    every broken rule at once.  ``duplicate_line_count`` needs the number of
    distinct complete rows, the only shuffle; the other counts are one
    map-side aggregation.  Delivered lines promise that ``(line_id,
    exported_at)`` determines the whole row, so when both columns are present
    the distinct count shuffles just those two narrow columns instead of
    whole rows (long resource paths included).
    """
    typed = type_billing(raw)
    present = set(typed.columns)
    missing = missing_columns(raw.columns)
    missing_text = ", ".join(missing)

    def col_or_null(name: str, dtype: str) -> Column:
        return F.col(name) if name in present else F.lit(None).cast(dtype)

    total = col_or_null("total_cost_usd", "double")
    counts = typed.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(total < 0).alias("negative_total_count"),
        F.count_if(total.isNull()).alias("missing_total_count"),
        F.count_if(col_or_null("usage_date", "date").isNull()).alias("invalid_date_count"),
        F.count_if(col_or_null("connector", "string").isNull()).alias("missing_connector_count"),
        F.count_if(col_or_null("owner", "string").isNull()).alias("missing_owner_count"),
        F.count_if(col_or_null("rows_synced", "long") == 0).alias("zero_volume_count"),
    )
    identity = ["line_id", "exported_at"] if {"line_id", "exported_at"} <= set(raw.columns) else raw.columns
    distinct_rows = raw.select(*identity).distinct().agg(F.count(F.lit(1)))
    joined = counts.select("*", distinct_rows.scalar().alias("distinct_count"))
    first_error = (
        F.when(F.lit(bool(missing)), F.lit(missing_columns_message(missing)))
        .when(F.col("line_count") == 0, F.lit(EMPTY_INPUT_MESSAGE))
        .when(F.col("negative_total_count") > 0, F.lit(NEGATIVE_COST_MESSAGE))
    )
    return joined.select(
        "line_count",
        F.lit(missing_text).alias("missing_columns"),
        "negative_total_count",
        "missing_total_count",
        "invalid_date_count",
        "missing_connector_count",
        "missing_owner_count",
        "zero_volume_count",
        (F.col("line_count") - F.col("distinct_count")).alias("duplicate_line_count"),
        first_error.isNull().alias("is_valid"),
        first_error.alias("first_error"),
    )


# Typed billing rows in DuckDB SQL over the stored ``billing_lines`` table:
# exact ``YYYY-MM-DD`` dates only, NaN costs as NULL.  Used as an independent
# statement of the ingest rules in tests.
BILLING_INGEST_SQL = """
SELECT
    CASE WHEN regexp_full_match(usage_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(usage_date, '%Y-%m-%d') AS DATE) END AS usage_date,
    connector,
    owner,
    environment,
    rows_synced,
    CASE WHEN isnan(connector_cost_usd) THEN NULL ELSE connector_cost_usd END AS connector_cost_usd,
    CASE WHEN isnan(warehouse_cost_usd) THEN NULL ELSE warehouse_cost_usd END AS warehouse_cost_usd,
    CASE WHEN isnan(total_cost_usd) THEN NULL ELSE total_cost_usd END AS total_cost_usd
FROM billing_lines
"""

# One row of validation counts, as DuckDB SQL over ``billing_lines``.
BILLING_CHECKS_SQL = f"""
WITH typed AS ({BILLING_INGEST_SQL}),
counts AS (
    SELECT count(*) AS line_count,
           count(*) FILTER (WHERE total_cost_usd < 0) AS negative_total_count,
           count(*) FILTER (WHERE total_cost_usd IS NULL) AS missing_total_count,
           count(*) FILTER (WHERE usage_date IS NULL) AS invalid_date_count,
           count(*) FILTER (WHERE connector IS NULL) AS missing_connector_count,
           count(*) FILTER (WHERE owner IS NULL) AS missing_owner_count,
           count(*) FILTER (WHERE rows_synced = 0) AS zero_volume_count
    FROM typed
),
dist AS (SELECT count(*) AS distinct_count FROM (SELECT DISTINCT * FROM billing_lines))
SELECT line_count, '' AS missing_columns, negative_total_count, missing_total_count,
       invalid_date_count, missing_connector_count, missing_owner_count, zero_volume_count,
       line_count - distinct_count AS duplicate_line_count,
       (line_count > 0 AND negative_total_count = 0) AS is_valid,
       CASE WHEN line_count = 0 THEN 'Input data is empty'
            WHEN negative_total_count > 0 THEN 'Costs must be non-negative' END AS first_error
FROM counts, dist
"""

# Stored billing lines carry every required column, so the check has no rows.
REQUIRED_COLUMNS_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS missing_column, CAST(NULL AS VARCHAR) AS message
FROM (SELECT * FROM billing_lines LIMIT 0) AS empty
"""
