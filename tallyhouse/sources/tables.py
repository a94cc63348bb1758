"""File-based catalog tables with explicit schemas and atomic writes.

Spark writes to a hidden staging directory, which is then committed by renaming it. A failed job
therefore leaves the table unchanged, and a table can be overwritten by a query that reads from it.
Each table supports one writer at a time. As with streaming checkpoints, the file system must
support atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import BooleanType, IntegerType, StructType

from tallyhouse.operators.skew import semi_join
from tallyhouse.schemas import build_schema
from tallyhouse.sources.folders import HadoopPath
from tallyhouse.sources.workspace import cached, new_scratch_path

BatchId = int | str | None

# Catalog comment that identifies the tables owned by this library.
_OWNERSHIP_MARKER = "Kept by tallyhouse"

# Maximum number of keys to collect for an IN filter. Larger key sets use a semi join.
_FEW_KEYS = 1_000


class Namespace:
    """A catalog namespace and the shared directory that stores its tables.

    The tables are external, so their data persists independently of the catalog: any session that
    opens the same location sees the same rows.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.folder = HadoopPath(spark, location).absolute()
        self._create()

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Namespace:
        """Create an empty namespace under the cluster's shared checkpoint directory."""
        location = new_scratch_path(spark, prefix)
        return cls(spark, location.rsplit("/", 1)[-1], location)

    def child(self, name: str) -> Namespace:
        """Open or create the namespace ``<parent>_<name>``, stored in a subdirectory."""
        return Namespace(self.spark, f"{self.name}_{name}", (self.folder / name).path)

    def recreate(self) -> Namespace:
        """Drop the namespace and its tables and views from the catalog, then recreate it empty.

        This resets its tables, batch history and streaming checkpoints for all sessions without
        deleting any files. Raises ``ValueError`` if the namespace contains managed data, because
        dropping it would delete that data.
        """
        managed_dir = HadoopPath(
            self.spark, unquote(self.spark.catalog.getDatabase(self.name).locationUri)
        )
        if managed_dir.names():
            raise ValueError(
                f"namespace {self.name} holds managed data in {managed_dir.path}"
            )
        self.spark.sql(f"DROP NAMESPACE {_quote_identifier(self.name)} CASCADE")
        _start_generation(self.folder)
        self._create()
        return self

    @property
    def home(self) -> HadoopPath:
        """The directory holding everything written since the namespace was last recreated."""
        return _get_current_generation(self.folder)

    def qualified(self, name: str) -> str:
        """Return the quoted, namespace-qualified SQL identifier for a table or view."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def table(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> Table:
        """Open a table, creating it empty if it does not exist."""
        return Table(self, name, schema, file_format)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return a DataFrame that reads it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int | None = None,
    ) -> KeyedTable:
        """Open a table that supports upserts, creating it empty if it does not exist."""
        return KeyedTable(self, name, schema, key, compact_after)

    def create_view(self, name: str, query: str) -> str:
        """Create or replace a non-materialized view of ``query`` and return its qualified name."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.qualified(name)

    def _create(self) -> None:
        location = _quote_literal((self.folder / "_managed").path)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {location}"
        )


class Table:
    """A versioned table that supports appends and overwrites.

    The current data is in the latest version directory. An append adds a subdirectory to it, and
    an overwrite creates a new version. Writes with a ``batch`` ID are idempotent: each batch is
    applied only once.

    The previous version remains readable. Older versions are deleted if this instance wrote them;
    versions from earlier runs are left to the storage retention policy.
    """

    def __init__(
        self, namespace: Namespace, name: str, schema: StructType, file_format: str
    ):
        self.spark = namespace.spark
        self.name = namespace.qualified(name)
        self.schema = schema
        self._format = file_format
        self._location = namespace.home / name
        self._root = _get_current_generation(self._location)
        self._versions_written: list[HadoopPath] = []
        self._register()

    @property
    def folder(self) -> HadoopPath:
        """The directory of the current version."""
        return self._version_folder(self._version())

    def read(self, batch: BatchId = None) -> DataFrame:
        """Read the current snapshot, or only the rows of one ``batch`` in the current version."""
        data_dir = (
            self.folder if batch is None else self.folder / _batch_folder_name(batch)
        )
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        df = reader.format(self._format).load(data_dir.path)
        # limit(0) tells the optimizer that the table is empty, so it can eliminate joins with it.
        return df if self.write_count() else df.limit(0)

    def related(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the stored rows whose ``key`` matches a row in ``df``.

        Keys mostly increase over time, so a range filter on the first key column lets Parquet skip
        older files.
        """
        if not self.write_count():
            return self.read()
        min_key, max_key = df.agg(F.min(key[0]), F.max(key[0])).first()
        return semi_join(
            self.read().filter(col(key[0]).between(min_key, max_key)), df, key
        )

    @contextmanager
    def recall(self, df: DataFrame, key: str) -> Iterator[DataFrame]:
        """Yield the stored rows whose ``key`` appears in ``df``, using null-safe matching.

        The ``with`` block can merge the two without recomputing ``df``. Small key sets are pushed
        down as a scan filter, which lets Parquet skip files and pages that cannot match.
        """
        if not self.write_count():
            yield self.read()
            return
        with cached(df):
            keys = {row[key] for row in df.select(key).distinct().take(_FEW_KEYS + 1)}
            if len(keys) > _FEW_KEYS:
                yield semi_join(self.read(), df, [key])
            else:
                key_filter = col(key).isin(keys - {None})
                yield self.read().filter(
                    key_filter | isnull(key) if None in keys else key_filter
                )

    def write_count(self) -> int:
        """Return the number of committed writes in the current version."""
        return len(self.folder.names("rows-"))

    def has_batch(self, batch: BatchId) -> bool:
        """Return whether ``batch`` was committed in the current or an earlier version."""
        if batch is None:
            return False
        name = _batch_folder_name(batch)
        return (self.folder / name).exists() or (
            self._root / "_applied" / name
        ).exists()

    def append(self, df: DataFrame, batch: BatchId = None) -> None:
        """Append ``df``, resolving columns by name and casting them to the table schema."""
        if self.has_batch(batch):
            return
        staging_dir = self._pending_folder()
        self._write(df, staging_dir)
        staging_dir.move_to(self.folder / _batch_folder_name(batch))
        self.spark.catalog.refreshTable(self.name)

    def insert(self, values: Iterable[tuple]) -> None:
        """Append a small number of literal rows, given as tuples in table column order."""
        self.append(self.spark.createDataFrame(values, self.schema))

    def replace(self, df: DataFrame, batch: BatchId = None) -> None:
        """Overwrite the table with ``df``."""
        if self.has_batch(batch):
            return
        staging_dir = self._pending_folder()
        self._write(df, staging_dir / _batch_folder_name(batch))
        self._start_version(staging_dir)

    def truncate(self) -> None:
        """Remove all rows from the table."""
        staging_dir = self._pending_folder()
        staging_dir.create()
        self._start_version(staging_dir)

    def recreate(self) -> None:
        """Drop the table and recreate it empty with its schema. Batch IDs can then be reused."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._root = _start_generation(self._location)
        self._register()

    def load(
        self,
        df: DataFrame,
        is_rejected: Column,
        quarantine: Table,
        batch: BatchId = None,
    ) -> None:
        """Write valid rows to this table and rejected rows to ``quarantine`` in a single pass.

        Appends to both tables if ``batch`` is given, and overwrites both otherwise.
        """
        tables = {False: self, True: quarantine}
        if all(table.has_batch(batch) for table in tables.values()):
            return
        column_types = {
            field.name: field.dataType for field in [*self.schema, *quarantine.schema]
        }
        typed_columns = [col(name).cast(dtype) for name, dtype in column_types.items()]
        staging_dir = self._pending_folder()
        flagged_df = df.select(
            *typed_columns, is_rejected.cast("int").alias("rejected")
        )
        flagged_df.write.partitionBy("rejected").format(self._format).save(
            staging_dir.path
        )
        for rejected, table in tables.items():
            table._adopt(staging_dir / f"rejected={rejected:d}", batch)
        staging_dir.remove()

    def _adopt(self, source_dir: HadoopPath, batch: BatchId) -> None:
        source_dir.create()
        if batch is None:
            staging_dir = self._pending_folder()
            staging_dir.create()
            source_dir.move_to(staging_dir / _batch_folder_name(batch))
            self._start_version(staging_dir)
        elif not self.has_batch(batch):
            source_dir.move_to(self.folder / _batch_folder_name(batch))
            self.spark.catalog.refreshTable(self.name)

    def _register(self) -> None:
        catalog = self.spark.catalog
        data_dir = self.folder
        data_dir.create()
        if not catalog.tableExists(self.name):
            catalog.createTable(
                self.name,
                data_dir.path,
                self._format,
                self.schema,
                _OWNERSHIP_MARKER,
                recursiveFileLookup="true",
            )
        elif catalog.getTable(self.name).description == _OWNERSHIP_MARKER:
            self._publish_version()
        else:
            raise ValueError(
                f"{self.name} exists, and is not one of this library's tables"
            )

    def _write(self, df: DataFrame, target_dir: HadoopPath) -> None:
        typed_df = df.select(
            [col(field.name).cast(field.dataType) for field in self.schema]
        )
        typed_df.write.format(self._format).save(target_dir.path)

    def _start_version(self, staging_dir: HadoopPath) -> None:
        for name in self.folder.names("rows-batch-"):
            (self._root / "_applied" / name).create()
        version_dir = self._version_folder(self._version() + 1)
        staging_dir.move_to(version_dir)
        self._publish_version()
        self._versions_written.append(version_dir)
        if len(self._versions_written) > 2:
            self._versions_written.pop(0).remove()

    def _publish_version(self) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(self.folder.path)}"
        )

    def _pending_folder(self) -> HadoopPath:
        return self._root / f"_pending-{uuid.uuid4().hex}"

    def _version(self) -> int:
        names = self._root.names("version-")
        return int(names[-1].removeprefix("version-")) if names else 0

    def _version_folder(self, version: int) -> HadoopPath:
        return self._root / f"version-{version:010d}"


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the rows changed.

    Changes are appended to the changelog ``<name>_changes``, and the view ``<name>`` returns the
    latest row for each key. :meth:`compact` compacts the changelog, and runs automatically every
    ``compact_after`` upserts if that is set.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int | None,
    ):
        self.schema = schema
        self.compact_after = compact_after
        self.key = list(key)
        self._changes = namespace.table(
            f"{name}_changes",
            build_schema(schema, revision=IntegerType(), deleted=BooleanType()),
        )
        self.name = namespace.create_view(name, self._latest_sql(self._changes.name))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the keys in ``matching``."""
        changelog = self._changes
        changes = (
            changelog.read()
            if matching is None
            else changelog.related(matching, self.key)
        )
        if self._changes.write_count() <= 1:
            return changes.filter(~col("deleted")).select(self.schema.names)
        return changes.sparkSession.sql(self._latest_sql("{changes}"), changes=changes)

    @contextmanager
    def recall(self, df: DataFrame, key: str) -> Iterator[DataFrame]:
        """Like :meth:`Table.recall`, but yield only current rows. ``key`` must be a key column."""
        with self._changes.recall(df, key) as changes:
            yield changes.sparkSession.sql(
                self._latest_sql("{changes}"), changes=changes
            )

    def recall_revisions(
        self, df: DataFrame, key: str
    ) -> AbstractContextManager[DataFrame]:
        """Like :meth:`recall`, but yield all stored revisions, saving the cost of deduplication."""
        return self._changes.recall(df, key)

    def has_batch(self, batch: BatchId) -> bool:
        """Return whether an upsert for ``batch`` has been committed."""
        return self._changes.has_batch(batch)

    def upsert(
        self, df: DataFrame, batch: BatchId = None, delete: Column | None = None
    ) -> None:
        """Insert or update one row per key, or delete the key where ``delete`` is true."""
        revision = self._changes.write_count()
        self._changes.append(self._as_changes(df, revision, delete), batch)
        if self.compact_after and revision >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact the changelog to the latest row per key, making full table scans cheaper."""
        self._changes.replace(self._as_changes(self.read(), 0))

    def accumulate(
        self,
        df: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
        batch: BatchId = None,
    ) -> None:
        """Aggregate new and stored rows by key with ``agg_funcs`` (e.g. ``F.sum``), then upsert."""
        if self.has_batch(batch):
            return
        if not self._changes.write_count():
            self.upsert(df, batch)
            return
        with cached(df):
            combined_df = self.read(matching=df).unionByName(df)
            agg_exprs = [
                agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
            ]
            self.upsert(combined_df.groupBy(self.key).agg(*agg_exprs), batch)

    @staticmethod
    def _as_changes(
        df: DataFrame, revision: int, delete: Column | None = None
    ) -> DataFrame:
        is_deleted = lit(False) if delete is None else delete.eqNullSafe(True)
        return df.withColumns({"revision": lit(revision), "deleted": is_deleted})

    def _latest_sql(self, changes_table: str) -> str:
        key_columns = [_quote_identifier(name) for name in self.key]
        select_exprs = [
            name if name in key_columns else f"max_by({name}, revision) AS {name}"
            for name in map(_quote_identifier, self.schema.names)
        ]
        return (
            f"SELECT {', '.join(select_exprs)} FROM {changes_table} "
            f"GROUP BY {', '.join(key_columns)} HAVING NOT max_by(deleted, revision)"
        )


def _get_current_generation(base_dir: HadoopPath) -> HadoopPath:
    """Return the latest generation directory, or ``base_dir`` if there is none.

    Recreating a table or namespace starts a new generation and leaves the old files in place.
    """
    names = base_dir.names("generation-")
    return base_dir / names[-1] if names else base_dir


def _start_generation(base_dir: HadoopPath) -> HadoopPath:
    generations = (
        int(name.removeprefix("generation-")) for name in base_dir.names("generation-")
    )
    generation_dir = base_dir / f"generation-{max(generations, default=0) + 1:06d}"
    generation_dir.create()
    return generation_dir


def _batch_folder_name(batch: BatchId) -> str:
    if batch is None:
        return f"rows-{uuid.uuid4().hex}"
    return f"rows-batch-{quote(str(batch), safe='')}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
