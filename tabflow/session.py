"""Spark session setup, plus checkpointing and concurrency helpers shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Settings that only take effect when the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job has far more distinct stages than fit in the default codegen cache of 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets avoid a TCP delayed ACK of about 40 ms on every short Python task. On a cluster, temp directory
# paths may exceed the socket path length limit, so enabling them there is left to the cluster administrator.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}

# Settings that can be changed at runtime.
TUNING_SETTINGS = {
    # The JVM does not JIT-compile larger methods, making whole-stage codegen over 50 columns up to nine times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An Arrow batch of 10,000 long strings takes 100 MB off-heap, and the same again in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # If a request body has duplicate JSON keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_shared_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run in any other session."""
    local_settings = (
        LOCAL_SETTINGS
        if os.name == "posix" and (master or "").partition("[")[0] == "local"
        else {}
    )
    builder = SparkSession.builder.appName("tabflow").config(
        map={**STARTUP_SETTINGS, **local_settings, **(settings or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the tuning settings without overriding values already set on the session."""
    for key, value in TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory on shared storage that all executors can access and that survives their loss.

    The directory is under `spark.checkpoint.dir`, which may be left unset only in local mode.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
            if not checkpoint_dir and not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tabflow-"))
        return sc.getCheckpointDir()


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so downstream steps and retried tasks see the same data."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
