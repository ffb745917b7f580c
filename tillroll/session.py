"""Session helpers: building a session, finding shared folders for job output.

Jobs never invent machine-local scratch space. Tables and staged files go
under the session's warehouse folder, lineage is cut with reliable
checkpoints in ``spark.checkpoint.dir``; both are read from the session.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tillroll",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where managed output lives, with its file system if it names one."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one under the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint into the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Let Spark hand rows to Python in batches of at most ``size``, unless the session sets a limit itself.

    Spark's own limit is a number of rows, which long texts turn into hundreds of megabytes on both sides.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, size)


@contextmanager
def bounded_tasks(rows: DataFrame, each: int = 1_000_000) -> Iterator[None]:
    """While a block runs jobs over a large table ``rows``, deal them to tasks of about ``each`` rows.

    Grouping and joining hold a task's rows in memory. With the session's fixed number of shuffle
    partitions a task's share grows with the table; here the number of tasks grows instead. The settings go
    back when the block ends, so the jobs must run within it. Tables that the session's partitions suffice for change nothing.
    """
    conf = rows.sparkSession.conf
    needed = -(-rows.count() // each)
    settings = {"spark.sql.shuffle.partitions": str(needed), "spark.sql.files.maxPartitionBytes": "16m",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    if needed <= int(conf.get("spark.sql.shuffle.partitions")):
        settings = {}
    before = {key: conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            conf.set(key, value)


def drop_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the files of a job's shuffles when the job ends, unless the session says otherwise itself.

    They otherwise stay until the driver happens to collect garbage, and fill the disks of a job of many steps.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, "true")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` cached while a block uses it several times (memory, spilling to disk).

    A lost cached block is recomputed from ``df``'s plan, so this is only for
    deterministic plans; it never replaces a checkpoint.
    """
    kept = df.persist()
    try:
        yield kept
    finally:
        kept.unpersist()


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the warehouse for one run of ``job``.

    Each run gets its own folder, so a run never sees or removes another
    run's tables; the name sorts by start time.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_dir(spark)}/tillroll_runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
