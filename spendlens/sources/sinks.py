"""Writers for job outputs.

Outputs are Spark folders (one or more part files).  Text and JSON go to new
folders only; ``write_table`` also replaces an earlier attempt at the same table,
as replayed batches need.  Tables meant for
re-reading are Parquet; the anomalies output is headered text; the summary is
one JSON object.  Readers come in pairs so a job can continue from what it
wrote, which also cuts the lineage of long plans.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Fields with quotes, commas or line breaks are quoted, and quotes in them doubled;
# outer spaces and backslashes are plain text.
RFC_CSV = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
}
# NULL is written as \N, which keeps it apart from the empty string.  Text that
# looks like that gets one more backslash.
NULL_MARK = "\\N"
LIKE_NULL_MARK = r"^\\+N\z"


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed because its folder does not exist or holds no files, and for no other reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_table(df: DataFrame, path: str) -> None:
    """Parquet, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def new_table(df: DataFrame, folder: str) -> DataFrame:
    """Write an intermediate table once, to a new folder under ``folder``, and read it back."""
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_written_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered delimited text with ISO dates, in a new folder.

    An empty result still gets a file with the header line.
    """
    marked = {
        f.name: F.when(F.col(f.name).rlike(LIKE_NULL_MARK), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    df.withColumns(marked).write.options(header=True, dateFormat="yyyy-MM-dd", nullValue=NULL_MARK, **RFC_CSV).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered text back and type its columns by name."""
    raw = spark.read.options(header=True, inferSchema=False, multiLine=True, nullValue=NULL_MARK, **RFC_CSV).csv(path)
    cols = []
    for field in schema.fields:
        value = F.col(field.name) if field.name in raw.columns else F.lit(None)
        if isinstance(field.dataType, T.StringType):
            value = F.when(value.rlike(LIKE_NULL_MARK), F.substr(value, F.lit(2))).otherwise(value)
        cols.append(value.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def write_json_object(df: DataFrame, path: str) -> None:
    """A one-row result as one JSON object (field order kept, dates ISO), in a new folder."""
    df.coalesce(1).write.option("dateFormat", "yyyy-MM-dd").option(
        "ignoreNullFields", False
    ).json(path)


def read_json_object(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)
