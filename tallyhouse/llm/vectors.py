"""Element-wise summation of fixed-size vectors across a DataFrame."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, map_batches


def sum_vectors(
    df: DataFrame, vector_fn: Callable[[Batches], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Return the element-wise sum of the vectors yielded by ``vector_fn``.

    At most ``size`` rows are collected to the driver, regardless of the number of tasks.
    """

    def sum_partition(batches):
        total = sum(vector_fn(batches), np.zeros(size))
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "value": total[indices]})

    partial_sums = map_batches(df, sum_partition, "place bigint, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
