"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tallyhouse.schemas import TIMESTAMP
from tallyhouse.sources.dataset import INPUT_SCHEMAS
from tallyhouse.sources.folders import HadoopPath


def cast_rows(schema: StructType, rows: Iterable[tuple]) -> list[tuple]:
    """Cast string and numeric literals to the schema's timestamp and decimal types."""

    def cast_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return (
            datetime.fromisoformat(value)
            if isinstance(value, str) and data_type == TIMESTAMP
            else value
        )

    data_types = [field.dataType for field in schema]
    return [
        tuple(cast_value(*pair) for pair in zip(row, data_types, strict=True))
        for row in rows
    ]


def create_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from tuples and a Spark schema."""
    records = [dict(zip(schema.names, row)) for row in cast_rows(schema, rows)]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and a schema."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_inputs(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return list(zip(*columns))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count occurrences of each row, for comparisons that ignore order but keep duplicates."""
    return Counter(collect_rows(rows) if isinstance(rows, DataFrame) else rows)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the input tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns and rows match the SQL result, with a tolerance for doubles only."""
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    actual = collect_rows(df)
    double_indices = [
        index for index, (_, data_type) in enumerate(df.dtypes) if data_type == "double"
    ]

    def comparison_key(row: tuple) -> tuple:
        return tuple(
            value is None if i in double_indices else value
            for i, value in enumerate(row)
        )

    actual_keys = to_multiset(map(comparison_key, actual))
    expected_keys = to_multiset(map(comparison_key, expected))
    surplus = list((actual_keys - expected_keys).items())
    missing = list((expected_keys - actual_keys).items())
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:3]}\nmissing: {missing[:3]}"
    expected_by_key = (
        {comparison_key(row): row for row in expected} if double_indices else {}
    )
    for index in double_indices:
        for row in actual:
            expected_value = expected_by_key[comparison_key(row)][index]
            assert expected_value is None or math.isclose(
                row[index], expected_value, rel_tol=1e-9, abs_tol=1e-12
            )


def assert_declared_schema(query_name: str, df: DataFrame) -> None:
    """Assert that column names and types match the query's declared schema, if it has one."""
    lines = Path(__file__).with_name("result_schemas.txt").read_text().splitlines()[1:]
    if declared_schema := dict(line.split(": ") for line in lines).get(query_name):
        assert ", ".join(map(" ".join, df.dtypes)) == declared_schema


def get_records_read(spark: SparkSession) -> int:
    """Return the cumulative number of records the local session has read from files and caches."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executor_source = context.env().metricsSystem().getSourcesByName("executor").head()
    return executor_source.metricRegistry().counter("recordsRead").getCount()


@contextmanager
def override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def inject_write_failure(table: str, after: bool = False) -> Iterator[None]:
    """Fail a write to ``table`` just before (or ``after``) it commits; expect the block to raise."""
    original_move_to = HadoopPath.move_to

    def move_or_fail(source: HadoopPath, target: HadoopPath) -> None:
        should_fail = f"/{table}/" in target.path
        if after or not should_fail:
            original_move_to(source, target)
        if should_fail:
            raise OSError("simulated failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated failure"
    ):
        patch.setattr(HadoopPath, "move_to", move_or_fail)
        yield
