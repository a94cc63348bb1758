"""Run NumPy code on Arrow batches inside Spark tasks, in chunks of bounded size."""

import os
import pickle
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
PIECE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that chunks of empty strings are also bounded.
_ROW_BYTES = 512

Batches = Iterable[pa.RecordBatch]
Model = TypeVar("Model")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""

    def apply_and_release_memory(batches):
        yield from func(batches)
        # Python workers are reused, so release this task's buffers for the next task.
        pa.default_memory_pool().release_unused()

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def map_columns(
    func: Callable[..., pa.Array], data_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF."""

    def apply_to_arrays(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    _configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_to_arrays, data_type)(*columns)


def map_texts(
    func: Callable[[pa.Array], pa.Array], data_type: str, text: Column
) -> Column:
    """Like :func:`map_columns`, but in chunks of about 1 MiB, with nulls as empty strings."""

    def apply_in_chunks(texts):
        return pa.concat_arrays([func(texts[chunk]) for chunk in pieces(texts)])

    return map_columns(apply_in_chunks, data_type, null_to_empty(text))


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """Fit a model on a bounded ``sample`` in one task, collecting only the model to the driver."""
    schema = to_arrow_schema(sample.schema)

    def fit_partition(batches):
        table = pa.Table.from_batches([batch.cast(schema) for batch in batches], schema)
        yield pa.record_batch({"model": [pickle.dumps(fit(table))]})

    model_rows = map_batches(
        sample.coalesce(1), fit_partition, "model binary"
    ).collect()
    return (
        pickle.loads(model_rows[0].model) if model_rows else fit(schema.empty_table())
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def pieces(values: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Return slices of about ``max_bytes`` over a string or binary array, keeping values intact."""
    return slice_by_weight(
        pc.binary_length(values).to_numpy().astype(np.int64) + _ROW_BYTES, max_bytes
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return contiguous slices, each with total weight at most ``limit`` plus its last weight."""
    chunk_ids = lengths_to_offsets(weights)[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(weights)]
    return map(slice, boundaries, boundaries[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive list lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array with no nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size, unless the session already configures one.

    Several copies of each batch are held off-heap and in the Python worker, so Spark's default
    costs hundreds of megabytes per task. In local mode, also add the library to the workers'
    ``PYTHONPATH`` so they can import it from any working directory.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.master.split("[")[0] == "local":
        paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys([*paths, str(Path(__file__).parents[2])])
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
