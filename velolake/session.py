"""Session set-up, shared folders and source-table access.

Jobs never pick a machine-local folder on their own: tables live in the session's
warehouse, and lineage is cut with ``DataFrame.checkpoint`` in the folder named by
``spark.checkpoint.dir`` (set here only when the session leaves it unset, as in tests).
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session clock (instants in, instants out),
# adaptive execution for runtime re-planning, skew splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # feeds sometimes repeat a key inside one JSON object; the last value counts
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "velolake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set one session setting for a while, then put back what was there."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` if the cluster names one.

    When the session has none (a local test session), a folder inside the warehouse is
    registered, so checkpoints still land on the same storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return (sc.getCheckpointDir() or target).rstrip("/")


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """A checkpoint location for one streaming query, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/streams/{name}"


def run_label(prefix: str) -> str:
    """A unique, SQL-safe name for one run of a job (database names, landing folders)."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed source table ``<source_dir>/<name>.parquet``, as it is partitioned on disk."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
