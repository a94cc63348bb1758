"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import KeyedTable, Namespace, Table

_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one namespace.

    After a failure, Spark replays the last micro-batch with the same batch ID. Every write is
    tagged with that ID, which makes it idempotent. A table is written only after the tables derived
    from its previous contents, so a replay reads the same data as the first attempt.
    """

    # Input table names, in the order their streams are passed to the job.
    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, namespace: Namespace):
        self.namespace = namespace

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the ``inputs`` streams into the single stream that the job processes."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all processed micro-batches."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one.

        With a trigger ``interval`` such as ``"1 minute"``, the query keeps polling for new input.
        Without one, it processes the available input and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = self.namespace.home / "_checkpoints" / type(self).__name__
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(self.process)
            .start()
        )

    def follow(self, dataset: Dataset, interval: str | None = None) -> DataFrame:
        """Run on the inputs in ``dataset`` until the query terminates, and return the result."""
        self.start(
            *map(dataset.stream, self.inputs), interval=interval
        ).awaitTermination()
        return self.result()


class StatefulJob(StreamJob):
    """A streaming job that uses Spark's state store and writes each batch's changes to a table."""

    output_mode = "update"
    table: Table | KeyedTable

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # The batch is already written, but must still be consumed to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch's changes, evaluating them exactly once."""
        self.table.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class MergingJob(StatefulJob):
    """A streaming job that merges each batch into a state table instead of using the state store.

    Use this when a job needs both the old and new value of a key. The state store exposes both
    only to a Python function, at the cost of one call per key.
    """

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        # AQE partition coalescing would enlarge sorts. A query captures its config at startup.
        conf = streams[0].sparkSession.conf
        previous_value = conf.get(_COALESCE_PARTITIONS_KEY)
        conf.set(_COALESCE_PARTITIONS_KEY, "false")
        try:
            return super().start(*streams, interval=interval)
        finally:
            conf.set(_COALESCE_PARTITIONS_KEY, previous_value)


def pre_aggregate(stream: DataFrame, keys: Sequence[str], **aggs: str) -> DataFrame:
    """Aggregate by ``keys`` within each Arrow batch, using ``aggs`` such as ``amount="sum"``.

    A stateful stream cannot aggregate before a join, and AQE does not split its skewed keys.
    """

    def aggregate_batches(batches):
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            renames = {f"{name}_{agg}": name for name, agg in aggs.items()}
            aggregated = grouped.aggregate(list(aggs.items())).rename_columns(renames)
            yield from aggregated.select(batch.schema.names).cast(
                batch.schema
            ).to_batches()

    return stream.mapInArrow(aggregate_batches, stream.schema)
