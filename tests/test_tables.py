"""Tests for table storage: atomic writes, idempotent batches, upserts and data retention."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tallyhouse.schemas import LONG, TEXT, build_schema
from tallyhouse.sources.folders import HadoopPath
from tallyhouse.sources.tables import Namespace
from tallyhouse.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    get_shared_folder,
    replace_materialized,
    workspace_scope,
)
from tests.support import to_multiset, create_df, collect_rows

SCHEMA = build_schema(key=LONG, value=TEXT)


def test_writes_are_visible_in_catalog_and_views(spark, namespace):
    table = namespace.table("things", SCHEMA)
    view = namespace.create_view("keys", f"SELECT key FROM {table.name}")
    assert collect_rows(spark.table(view)) == []
    table.insert([(1, "a")])
    table.append(spark.sql("SELECT 'b' AS value, 2 AS key, 0 AS ignored"))
    assert (
        to_multiset(spark.table(table.name))
        == to_multiset(table.read())
        == to_multiset([(1, "a"), (2, "b")])
    )
    table.replace(table.read().filter("key = 2"))
    assert collect_rows(spark.table(view)) == [(2,)]
    table.truncate()
    assert collect_rows(spark.table(view)) == collect_rows(table.read()) == []


def test_failed_write_leaves_table_unchanged(spark, namespace):
    table = namespace.table("things", SCHEMA)
    table.append(create_df(spark, SCHEMA, [(1, "a")]))
    value_col = when(col("id") == 99, raise_error("lost")).otherwise("x")
    failing_df = spark.range(100).select(
        col("id").alias("key"), value_col.alias("value")
    )
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException, match="lost"):
            write(failing_df, batch=1)
    assert collect_rows(table.read()) == [(1, "a")]
    assert not table.has_batch(1)


def test_batch_append_is_idempotent_across_versions_and_sessions(spark, namespace):
    df = create_df(spark, SCHEMA, [(1, "a")])
    table = namespace.table("things", SCHEMA)
    table.append(df, batch="in/a*.csv")
    assert collect_rows(table.read("in/a*.csv")) == [(1, "a")]
    table.replace(table.read())
    other_namespace = Namespace(
        spark.newSession(), f"{namespace.name}_2", namespace.folder.path
    )
    reopened = other_namespace.table("things", SCHEMA)
    reopened.append(df, batch="in/a*.csv")
    assert collect_rows(reopened.read()) == [(1, "a")]


def test_cleanup_only_removes_versions_from_current_run(spark, namespace):
    previous_run_table = namespace.table("things", SCHEMA)
    previous_run_table.replace(create_df(spark, SCHEMA, [(1, "a")]))
    snapshot_df = previous_run_table.read()
    table = namespace.table("things", SCHEMA)
    versions = []
    for _ in range(3):
        table.truncate()
        versions.append(table.folder)
    assert [version.exists() for version in versions] == [False, True, True]
    assert collect_rows(snapshot_df) == [(1, "a")]


@pytest.mark.parametrize("what", ["namespace", "table"])
def test_recreate_clears_rows_and_batch_history_across_sessions(spark, namespace, what):
    df = create_df(spark, SCHEMA, [(1, "a")])
    table = namespace.table("things", SCHEMA)
    table.append(df, batch="first")
    table.replace(table.read())
    snapshot_df = table.read()
    {"namespace": namespace, "table": table}[what].recreate()
    other_namespace = Namespace(
        spark.newSession(), f"{namespace.name}_2", namespace.folder.path
    )
    for reopened in (ns.table("things", SCHEMA) for ns in (namespace, other_namespace)):
        assert (
            collect_rows(reopened.read())
            == collect_rows(reopened.spark.table(reopened.name))
            == []
        )
    reopened.append(df, batch="first")
    assert collect_rows(reopened.read()) == collect_rows(snapshot_df) == [(1, "a")]


def test_tables_not_owned_by_namespace_are_not_modified(spark, namespace):
    spark.range(3).write.saveAsTable(namespace.qualified("theirs"))
    with pytest.raises(ValueError, match="managed data"):
        namespace.recreate()
    with pytest.raises(ValueError, match="not one of"):
        namespace.table("theirs", SCHEMA)
    assert spark.table(namespace.qualified("theirs")).count() == 3


def test_upserts_and_deletes_survive_compaction(spark, namespace):
    table = namespace.keyed_table("things", SCHEMA, ["key"])
    table.compact_after = 2
    expected = {}
    for changes in [
        {1: "a", 2: "b", 5: "x"},
        {1: None},
        {2: "x", 3: "c"},
        {2: "d", 3: "x"},
    ]:
        table.upsert(
            create_df(spark, SCHEMA, changes.items()), delete=col("value") == "x"
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "x"
        }
        assert (
            to_multiset(table.read())
            == to_multiset(spark.table(table.name))
            == to_multiset(expected.items())
        )


def test_workspace_scope_cleans_up_only_its_own_files_in_shared_folder(spark):
    outer_df = materialize(spark.range(3))
    with workspace_scope():
        files = materialize(spark.range(3)).inputFiles()
        assert files and all(get_shared_folder(spark) in file for file in files)
    assert not any(HadoopPath(spark, file).exists() for file in files)
    assert outer_df.count() == 3


def test_iterative_materialization_retains_only_latest_result(spark):
    shared_folder = HadoopPath(spark, get_shared_folder(spark))
    initial_count = len(shared_folder.names("rows_"))
    df = materialize_with_cleanup(lambda: materialize(materialize(spark.range(3))))
    df = replace_materialized(df, df.filter("id > 0"))
    assert (df.count(), len(shared_folder.names("rows_"))) == (2, initial_count + 1)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
