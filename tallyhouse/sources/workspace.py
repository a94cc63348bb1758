"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Intermediate result directories this process has not yet deleted, and the thread that wrote each.
_owner_thread_by_folder: dict[HadoopPath, threading.Thread] = {}
_folder_by_df: WeakKeyDictionary[DataFrame, HadoopPath] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}_{uuid.uuid4().hex[:16]}"


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage and gives Spark accurate size statistics for planning later joins.
    """
    spark = rows.sparkSession
    scratch_dir = HadoopPath(spark, new_scratch_path(spark, "rows"))
    rows.write.parquet(scratch_dir.path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir.path)
    _owner_thread_by_folder[scratch_dir] = threading.current_thread()
    _folder_by_df[materialized_df] = scratch_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that are no longer needed."""
    for df in dfs:
        _remove(_folder_by_df.pop(df))


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as the next iteration's result, then release ``previous_df``."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


@contextmanager
def workspace_scope() -> Iterator[None]:
    """On exit, delete the intermediate results materialized during the ``with`` block."""
    existing_dirs = set(_owner_thread_by_folder)
    try:
        yield
    finally:
        for path in set(_owner_thread_by_folder) - existing_dirs:
            _remove(path)


def materialize_with_cleanup(transform: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of ``transform`` and delete the intermediate results it created."""
    existing_dirs = set(_owner_thread_by_folder)
    materialized_df = materialize(transform(*args))
    for path in (
        set(_owner_thread_by_folder) - existing_dirs - {_folder_by_df[materialized_df]}
    ):
        if _owner_thread_by_folder.get(path) is threading.current_thread():
            _remove(path)
    return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _remove(path: HadoopPath) -> None:
    del _owner_thread_by_folder[path]
    path.remove()
