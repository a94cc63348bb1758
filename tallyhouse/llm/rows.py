"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

ROW = "row"


def wrap_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a struct and add ``working_cols``, avoiding name collisions."""
    return df.select(struct("*").alias(ROW), *_alias_columns(working_cols))


def unwrap_rows(wrapped_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the nested columns and append ``result_cols``, replacing any with the same name."""
    field_names = wrapped_df.schema[ROW].dataType.names
    passthrough_cols = {
        name: col(ROW)[name] for name in field_names if name.lower() not in result_cols
    }
    return wrapped_df.select(*_alias_columns(passthrough_cols | result_cols))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
