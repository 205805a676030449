"""Spark session setup, and the shared checkpoint folder that lets intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A Parquet split of log lines this size expands to roughly 200 MB of rows.
MAX_SPLIT_BYTES = 16 * 1024 * 1024

# Settings that the operators rely on and that can be applied to a running session.
TUNING_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Log text compresses so well that even a small file is worth parsing in several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Apply per-group top-N limits before the shuffle, even for large N.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000000",
    # Check each value of an IN filter against page statistics, not just the min/max range of the list.
    "spark.sql.parquet.pushdown.inFilterThreshold": "128",
    # Keep the last value of a duplicate JSON key instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Spark's default, INT96, has no statistics, so time filters could not skip the files that jobs write.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams checkpoint in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and streams run the same plans repeatedly. These two settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("loadsweep")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def apply_tuning_defaults(spark: SparkSession) -> None:
    """Apply `TUNING_DEFAULTS` without overriding explicitly configured settings."""
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started inside the context keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap input splits at `MAX_SPLIT_BYTES`, or one row group, so that tasks can sort them in memory.

    Applies to queries run and streams started inside the context. An existing lower limit is preserved.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return settings_applied(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(
                min(max_partition_bytes, MAX_SPLIT_BYTES)
            )
        },
    )


def one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each task to one file by setting the file open cost to the maximum split size."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return settings_applied(
        spark, {"spark.sql.files.openCostInBytes": str(max_partition_bytes)}
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadsweep-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that downstream queries do not recompute it.

    With `free_shuffles`, Spark deletes the computation's shuffle files immediately instead of waiting for garbage
    collection. They are no longer needed because the checkpoint survives executor loss.
    """
    conf = df.sparkSession.conf
    get_shared_folder(df.sparkSession)
    if not free_shuffles:
        return df.checkpoint()
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
