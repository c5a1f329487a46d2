"""SparkSession setup and checkpointing of intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "airtime",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a SparkSession with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be shared by all executors and outlive them.

    It may be left unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="airtime-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, target: str | None, name: str) -> str:
    """Return `target` if given, otherwise a unique path under the shared directory."""
    return (
        target.rstrip("/")
        if target
        else f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame, *, release_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so it can be reused without recomputation.

    With `release_shuffles`, Spark removes the upstream shuffle files as soon as the checkpoint is
    written instead of waiting for the next garbage collection.
    """
    spark = df.sparkSession
    get_shared_dir(spark)
    if release_shuffles:
        # A DataFrame captures this setting at creation time.
        with setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ):
            df = df.select("*")
    return df.checkpoint()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def checkpoint_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint `df` and return it with a small aggregate computed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, aggregate.alias("value")))
    return checkpointed_df, observation.get["value"]
