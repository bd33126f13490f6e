"""Spark session configuration and the shared directory for intermediate results."""

import functools
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Hourly weather data compresses to under ten bytes per row, so Spark's default splits hold too many
# rows for one task. These apply only where the cluster does not set its own values.
SCAN_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
}

# Upper bounds for the library's own weather scans on any session: about a million hourly rows per task.
_SPLIT_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
}

# Settings that only take effect at session startup. The jobs run many similar query plans, and
# these let all of them, including restarted streams, share the codegen cache. Spark also
# cleans up each checkpoint once no DataFrame references it.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or start one tuned for this workload. The library runs on any session."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("rainledger")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SCAN_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``32m`` or ``512kb`` to bytes."""
    size = size.strip().lower().removesuffix("b")
    return (
        int(size)
        if size.isdigit()
        else int(size[:-1]) * 1024 ** ("kmgtp".index(size[-1]) + 1)
    )


@functools.lru_cache(maxsize=8)
def _session_with_split_settings(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    scan_session = spark.newSession()
    for key, value in settings - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    for key, limit in _SPLIT_LIMITS.items():
        scan_session.conf.set(
            key, min(limit, _parse_byte_size(scan_session.conf.get(key)))
        )
    return scan_session


def scan_with_small_splits(
    spark: SparkSession, scan_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Build a batch or streaming file scan with a capped split size, so more input means more tasks, not larger ones.

    Split size comes from the session that opens the files, so ``scan_fn`` receives a separate session
    and the settings of ``spark`` are unchanged. A Parquet row group is never split.
    """
    view_name = f"rainledger_scan_{uuid.uuid4().hex}"
    scan_fn(
        _session_with_split_settings(spark, frozenset(spark.conf.getAll.items()))
    ).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@functools.cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="rainledger-")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_temp_dir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory without creating it."""
    return f"{get_shared_dir(spark)}/rainledger-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
