"""Session helpers: a tuned local session for tests and tools, table loading,
and the shared scratch folder jobs write their outputs under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "quarry") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shuffle_parts(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, the default for orderings and buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session without a shared folder is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="quarry-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used output folder for one run of job ``name``."""
    return f"{scratch_root(spark)}/quarry-out/{name}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["build_session", "shuffle_parts", "read_table", "scratch_root", "run_dir", "is_local_path", "local_path"]


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one input split per core.

    A scan of few large row groups yields fewer partitions than the cluster
    has cores; then the rows are dealt round-robin over the default
    parallelism. Scans that already have enough splits (any large input)
    are returned unchanged, so no shuffle is added at scale."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
