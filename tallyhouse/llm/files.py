"""Stream files between tasks and shared storage, for formats Spark cannot read or write."""

import uuid
from collections.abc import Callable
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.batches import Batches, map_batches
from tallyhouse.sources.folders import HadoopPath

SUCCESS_MARKER = "_SUCCESS"

_BUFFER_BYTES = 1 << 20


def write_partitions(
    df: DataFrame,
    path: str,
    suffix: str,
    write_batches: Callable[[Batches, pa.NativeFile], None],
) -> None:
    """Use ``write_batches`` to write one file per non-empty partition to a new directory ``path``.

    Each task writes to a hidden temporary file and renames it on completion, so failed or retried
    tasks never expose partial or duplicate output. File names sort in partition order.
    """
    output_dir = HadoopPath(df.sparkSession, path).absolute()
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty")
    output_dir.create()
    uri = output_dir.path

    def write_file(batches):
        batches = iter(batches)
        first_batch = next(batches, None)
        if first_batch is None:
            return
        filesystem, root = _resolve_filesystem(uri)
        name = f"part-{TaskContext.get().partitionId():08d}{suffix}"
        temp_path = f"{root}/_pending-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as output:
            write_batches(chain([first_batch], batches), output)
        filesystem.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"name": [name]})

    map_batches(df, write_file, "name string").write.format("noop").mode(
        "append"
    ).save()
    filesystem, root = _resolve_filesystem(uri)
    filesystem.open_output_stream(f"{root}/{SUCCESS_MARKER}").close()


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return the ``path`` of each file matching ``pattern``, distributed across tasks by size."""
    return (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter=pattern)
        .select("path")
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file returned by :func:`list_files` for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
