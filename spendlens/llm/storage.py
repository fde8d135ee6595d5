"""Intermediate tables in the session's shared checkpoint folder.

A written table cuts a plan's lineage and survives the loss of executors, and
its measured size lets Spark choose the next join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spendlens.session import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
