"""Validate incoming rows against table constraints, which file formats do not enforce.

Incoming rows have a unique ``load_id`` and store timestamps as strings. Empty strings are treated
as null, and a null value violates only the NOT NULL constraint.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.operators.skew import union_by_name, anti_join
from tallyhouse.schemas import TEXT, TIMESTAMP

LOAD_ID = "load_id"
VERDICT = "verdict"
LOADED = "loaded"


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``column`` references the primary key of the ``parent`` table."""

    column: str
    parent: "TableRules"


@dataclass(frozen=True)
class TableRules:
    """The constraints on a table's rows. Every column in ``schema`` is required.

    Attributes:
        widths: maximum number of characters per string column, or digits per integer column.
        domains: allowed values per column.
        checks: functions that build additional CHECK conditions each row must satisfy.
    """

    name: str
    load_name: str
    schema: StructType
    widths: Mapping[str, int]
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    checks: Sequence[Callable[[], Column]] = ()
    key: str | None = None
    foreign_key: ForeignKey | None = None


def find_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``load_id`` and ``column_name`` of each required value that is null or empty."""
    return _explode_violations(
        df, [_violation_struct(name, _is_missing(name)) for name in columns]
    )


def find_domain_violations(
    df: DataFrame, domains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find values outside their column's allowed set, reported as ``bad_value``."""
    violations = [
        _violation_struct(
            name, ~_null_if_empty(name).isin(*allowed), col(name).alias("bad_value")
        )
        for name, allowed in domains.items()
    ]
    return _explode_violations(df, violations)


def find_type_violations(
    df: DataFrame, schema: StructType, widths: Mapping[str, int]
) -> DataFrame:
    """Find values that do not fit their column type; ``problem`` is format, length or precision."""
    problem_by_type = {TIMESTAMP: "format", TEXT: "length"}
    violations = [
        _violation_struct(
            name,
            ~_is_missing(name) & violates_type,
            lit(problem_by_type.get(schema[name].dataType, "precision")).alias(
                "problem"
            ),
        )
        for name, violates_type in _type_violation_conditions(schema, widths).items()
    ]
    return _explode_violations(df, violations)


def find_predicate_violations(df: DataFrame, condition: Column) -> DataFrame:
    """Find rows where ``condition`` is false. A null result passes, as in a SQL CHECK constraint."""
    return df.filter(~condition)


def find_primary_key_violations(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Find keys that would be null or duplicated if ``incoming`` were appended to ``existing``."""
    all_keys = union_by_name([existing.select(key), incoming.select(key, LOAD_ID)])
    return (
        all_keys.groupBy(_null_if_empty(key).alias("key_value"))
        .agg(
            count_if(col(LOAD_ID).isNull()).alias("stored_rows"),
            count(LOAD_ID).alias("load_rows"),
            F.min(LOAD_ID).alias("first_load_id"),
        )
        .filter(col("key_value").isNull() | (col("stored_rows") + col("load_rows") > 1))
        .withColumn("key_value", col("key_value").cast("string"))
    )


def find_foreign_key_violations(
    df: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return ``column`` values absent from the single-column ``parent_keys`` as ``missing_key``."""
    orphans = anti_join(
        df.filter(~_is_missing(column)), parent_keys.toDF(column), [column]
    )
    return orphans.select(LOAD_ID, col(column).cast("string").alias("missing_key"))


def first_row_violation(rules: TableRules) -> Column:
    """Return the first row-level constraint violation, or null if there is none."""
    type_violations = _type_violation_conditions(rules.schema, rules.widths)
    timestamp_cols = [
        column.name for column in rules.schema if column.dataType == TIMESTAMP
    ]
    domain_violations = [
        ~col(name).isin(*allowed) for name, allowed in rules.domains.items()
    ]
    return (
        when(any_of(map(_is_missing, rules.schema.names)), "missing")
        .when(any_of(type_violations[name] for name in timestamp_cols), "bad_date")
        .when(
            any_of(
                type_violations[name]
                for name in type_violations
                if name not in timestamp_cols
            ),
            "too_wide",
        )
        .when(
            any_of([*domain_violations, *(~check() for check in rules.checks)]),
            "bad_value",
        )
    )


def with_validation_status(
    incoming: DataFrame,
    rules: TableRules,
    existing: DataFrame | None = None,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Add the ``verdict`` that each row would get if inserted one by one in ``load_id`` order.

    In order of precedence, this is the result of :func:`first_row_violation`; ``orphan`` if the
    foreign key is not in ``parents``; ``duplicate_key`` if the primary key is in ``existing`` or
    an earlier valid row; otherwise ``loaded``.
    """
    validated = incoming.withColumn(VERDICT, first_row_violation(rules))
    if rules.foreign_key:
        column = rules.foreign_key.column
        parent = rules.foreign_key.parent
        validated = _flag_unmatched_rows(
            validated, parents.select(col(parent.key).alias(column)), "orphan"
        )
    if rules.key:
        first_per_new_key = (
            validated.filter(col(VERDICT).isNull())
            .groupBy(rules.key)
            .agg(F.min(LOAD_ID).alias(LOAD_ID))
            .join(existing.select(rules.key), rules.key, "left_anti")
        )
        validated = _flag_unmatched_rows(
            validated, first_per_new_key.select(LOAD_ID), "duplicate_key"
        )
    return validated.select(
        *incoming.columns, coalesce(VERDICT, lit(LOADED)).alias(VERDICT)
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast valid rows to ``schema``, parsing timestamps and rounding amounts."""
    return df.withColumns(
        {column.name: col(column.name).try_cast(column.dataType) for column in schema}
    )


def _flag_unmatched_rows(
    df: DataFrame, valid_keys: DataFrame, verdict: str
) -> DataFrame:
    """Set ``verdict`` on unflagged rows with no match in ``valid_keys``, which must be unique."""
    return (
        df.join(valid_keys.withColumn("_listed", lit(True)), valid_keys.columns, "left")
        .withColumn(VERDICT, coalesce(VERDICT, when(col("_listed").isNull(), verdict)))
        .drop("_listed")
    )


def _type_violation_conditions(
    schema: StructType, widths: Mapping[str, int]
) -> dict[str, Column]:
    conditions = {}
    for column in schema:
        value = col(column.name)
        if column.dataType == TIMESTAMP:
            conditions[column.name] = parse_timestamp(value).isNull()
        elif isinstance(column.dataType, DecimalType):
            conditions[column.name] = value.try_cast(column.dataType).isNull()
        elif column.dataType == TEXT:
            conditions[column.name] = length(value) > widths[column.name]
        else:
            max_value = 10 ** widths[column.name] - 1
            conditions[column.name] = ~value.between(-max_value, max_value)
    return conditions


def _is_missing(name: str) -> Column:
    return col(name).isNull() | (col(name).cast("string") == "")


def _null_if_empty(name: str) -> Column:
    return when(~_is_missing(name), col(name))


def _violation_struct(column: str, is_violated: Column, *details: Column) -> Column:
    return when(is_violated, struct(lit(column).alias("column_name"), *details))


def _explode_violations(df: DataFrame, violations: list[Column]) -> DataFrame:
    exploded = df.select(LOAD_ID, explode(array(violations)).alias("finding"))
    return exploded.filter(col("finding").isNotNull()).select(LOAD_ID, "finding.*")
