"""Session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "spendlens") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, UTC clock."""
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of billing lines.

    Scan splits of ``target_partition_bytes`` keep each task's input bounded;
    the initial shuffle partition count is sized from the input (at least
    three waves of tasks), and adaptive execution then coalesces the small
    post-aggregation shuffles (the daily grain is far smaller than the lines)
    and splits skewed ones.  Dimension sides are broadcast only when measured
    below the threshold.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    partitions = max(3 * total_cores, by_size)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Set runtime SQL settings on an existing session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``
    and it must be set: a machine-local folder would not survive the loss of
    an executor.  Only a local-mode session without one gets a fresh folder
    under the system temp directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for reliable checkpoints")
    target = configured or tempfile.mkdtemp(prefix="spendlens-ckpt-")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
