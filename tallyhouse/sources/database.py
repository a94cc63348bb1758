"""Parallel JDBC reads and writes for relational database tables."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.types import StructType

from tallyhouse.schemas import TEXT
from tallyhouse.sources.workspace import materialize

# Derby loads twice as fast with table-level locking as with row-level locking. These settings
# take effect when the database boots.
_DERBY_SETTINGS = {"derby.storage.rowLocking": "false", "derby.locks.waitTimeout": "-1"}
_KEY_SAMPLE_SIZE = 5_000


@dataclass(frozen=True)
class DatabaseTable:
    """A database table, identified by its JDBC ``url`` and table ``name``.

    Attributes:
        batch_size: the number of rows fetched or inserted per round trip.
        connections: the maximum number of concurrent connections per read or write.
        options: additional JDBC options, such as the user name.
        quote: the database's identifier quote character.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    batch_size: int = 10_000
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    quote: str = '"'

    def read(self, schema: StructType, partition_column: str = "id") -> DataFrame:
        """Read every row exactly once, partitioned by :meth:`key_ranges` and cast to ``schema``."""
        df = self._load(self.name, self.key_ranges(partition_column))
        return df.select([df[c.name].cast(c.dataType).alias(c.name) for c in schema])

    def key_ranges(self, column: str) -> list[str]:
        """Return predicates that split an integer ``column`` into balanced partitions.

        The column should ideally be indexed. Bounds are quantiles of a sample taken in the
        database, because a few outlier keys would skew equal-width ranges toward one connection.
        """
        column_names = {name.lower(): name for name in self._load(self.name).columns}
        key = f"{self.quote}{column_names[column.lower()]}{self.quote}"
        # A stride ending in 1 avoids sampling bias when keys increment by 2, 5 or 10.
        stride = self.count() // (10 * _KEY_SAMPLE_SIZE) * 10 + 1
        sample = self._load(
            f"(SELECT {key} FROM {self.name} WHERE MOD({key}, {stride}) = 0) drawn"
        )
        quantiles = [i / self.connections for i in range(1, self.connections)]
        bounds = (
            quantiles and sample.agg(percentile_approx(sample[0], quantiles)).first()[0]
        )
        if not bounds:
            return ["1 = 1"]
        inner_ranges = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_ranges,
            f"{key} >= {bounds[-1]}",
        ]

    def count(self) -> int:
        """Return the row count, pushing the aggregation down to the database."""
        count_df = self._load(
            f"(SELECT COUNT(*) AS row_count FROM {self.name}) counted"
        )
        return int(count_df.first()[0])

    def recreate(self, schema: StructType, varchar_length: int = 4000) -> None:
        """Drop the table if it exists and create an empty one with ``schema``."""
        text_types = [
            f"{c.name} VARCHAR({varchar_length})" for c in schema if c.dataType == TEXT
        ]
        options = (
            {"createTableColumnTypes": ", ".join(text_types)} if text_types else {}
        )
        columns = [
            f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in schema
        ]
        self._save(self.spark.range(0).selectExpr(*columns), "overwrite", **options)

    def append(self, rows: DataFrame) -> None:
        """Insert ``rows`` in batches, using one transaction per connection.

        This is not idempotent: a task that fails just after committing is retried and inserts
        duplicates. :meth:`reload` guards against that.
        """
        self._save(rows, "append")

    def reload(
        self, schema: StructType, dfs: Sequence[DataFrame], max_attempts: int = 3
    ) -> None:
        """Recreate the table and append ``dfs``, retrying the full load on a row count mismatch."""
        dfs = [materialize(df.select(schema.names)) for df in dfs]
        expected_count = sum(df.count() for df in dfs)
        for _ in range(max_attempts):
            self.recreate(schema)
            for df in dfs:
                self.append(df)
            if self.count() == expected_count:
                return
        raise RuntimeError(
            f"{self.name} does not hold the {expected_count} rows sent to it"
        )

    def _load(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._settings()
        )

    def _save(self, rows: DataFrame, mode: str, **options: str) -> None:
        rows.write.jdbc(self.url, self.name, mode, self._settings() | options)

    def _settings(self) -> dict[str, str]:
        return {
            "fetchsize": str(self.batch_size),
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.connections),
            "preferTimestampNTZ": "true",
            **self.options,
        }


@contextmanager
def embedded_table(spark: SparkSession, name: str) -> Iterator[DatabaseTable]:
    """Yield a handle to a not-yet-created table in a new in-memory Derby database, dropped on exit.

    The database is embedded, so it is visible only to this process. That works in local mode;
    on a cluster, give :class:`DatabaseTable` the URL of a database that every executor can reach.
    """
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tallyhouse_{uuid.uuid4().hex}"

    def stop_database(action: str) -> None:
        # Derby signals a successful shutdown or drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};{action}=true")

    with closing(
        java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        for setting, value in _DERBY_SETTINGS.items():
            connection.createStatement().execute(
                f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{setting}', '{value}')"
            )
    stop_database("shutdown")
    try:
        yield DatabaseTable(spark, url, name)
    finally:
        stop_database("drop")
