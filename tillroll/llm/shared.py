"""What the operators share: objects kept by every executor process, and stored steps of a job."""

from __future__ import annotations

import functools
import pickle
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tillroll.session import checkpoint_dir

# The steps stored so far by the innermost running function that keeps only its result.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of a class of this package; read it in a task with ``loaded``."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def loaded(shared: Broadcast) -> Any:
    """The shared object of this process. What it caches in itself stays for later tasks."""
    if not hasattr(shared, "loaded"):
        shared.loaded = pickle.loads(shared.value)
    return shared.loaded


def stored(df: DataFrame) -> DataFrame:
    """Write a step of a job as a table in the shared checkpoint folder and read it from there.

    Later steps then survive lost executors without redoing it. The table goes when the session ends.
    Steps may hold all texts, so they are compressed well.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/step-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    folder, files = _folder(spark, path)
    files.deleteOnExit(folder)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return spark.read.parquet(path)


def _folder(spark: SparkSession, path: str) -> tuple[Any, Any]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def only_result_stored(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what ``function`` returns and remove the steps that it stored on the way."""
    @functools.wraps(function)
    def run(*args, **kwargs) -> DataFrame:
        outer, steps = _passing.get(), []
        _passing.set(steps)
        try:
            result = function(*args, **kwargs)
            _passing.set(outer)
            return stored(result)
        finally:
            _passing.set(outer)
            spark = SparkSession.active()
            for path in steps:
                folder, files = _folder(spark, path)
                files.delete(folder, True)
    return run


def portions(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The same rows in small batches, so that a task holds the results of few long texts at a time.

    After the last one, memory that Arrow keeps for later use goes back to the system: the process may idle for long.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch[start:start + rows]
    pa.default_memory_pool().release_unused()
