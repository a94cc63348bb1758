"""Data quality checks for constraint violations and anomalies."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse import rules
from tallyhouse.operators import anomalies, constraints
from tallyhouse.operators.comparison import union_sources
from tallyhouse.operators.constraints import TableRules
from tallyhouse.operators.skew import union_by_name
from tallyhouse.sources.dataset import Dataset


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values in incoming rows."""
    return _check_loads(
        Dataset(spark, data_dir),
        rules.BROKERAGE_RULES,
        lambda df, table: constraints.find_missing_values(df, table.schema.names),
    )


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming account and operation types outside the allowed values."""
    return _check_loads(
        Dataset(spark, data_dir),
        [table for table in rules.BROKERAGE_RULES if table.domains],
        lambda df, table: constraints.find_domain_violations(df, table.domains),
    )


def check_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that violate their column's length, precision or timestamp format."""
    return _check_loads(
        Dataset(spark, data_dir),
        rules.BROKERAGE_RULES,
        lambda df, table: constraints.find_type_violations(
            df, table.schema, table.widths
        ),
    )


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming operations whose amount would not be positive once stored."""
    incoming_df = Dataset(spark, data_dir).operation_loads
    return constraints.find_predicate_violations(
        incoming_df, rules.amount_is_positive()
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user and login keys that would be duplicated or null after appending incoming rows."""
    data = Dataset(spark, data_dir)
    return union_by_name(
        constraints.find_primary_key_violations(
            existing_df, incoming_df, table.key
        ).select(lit(table.name).alias("entity"), "*")
        for table, existing_df, incoming_df in zip(
            rules.BROKERAGE_RULES, data.brokerage, data.loads
        )
        if table.key
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows whose parent user or login is in neither existing nor incoming data."""
    data = Dataset(spark, data_dir)
    existing_tables = data.brokerage

    def find_orphans(df: DataFrame, table: TableRules) -> DataFrame:
        parent = table.foreign_key.parent
        parent_dfs = [
            getattr(existing_tables, parent.name),
            data.read(parent.load_name),
        ]
        parent_keys = union_by_name(
            parent_df.select(parent.key) for parent_df in parent_dfs
        )
        return constraints.find_foreign_key_violations(
            df, table.foreign_key.column, parent_keys
        )

    return _check_loads(
        data,
        [table for table in rules.BROKERAGE_RULES if table.foreign_key],
        find_orphans,
    )


def check_activity_before_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with operations or trades that predate their registration."""
    return anomalies.find_activity_before_registration(
        *Dataset(spark, data_dir).brokerage
    )


def check_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs within a source, which fan out reconciliation joins."""
    data = Dataset(spark, data_dir)
    return anomalies.find_duplicate_ids(union_sources(data.ledger, data.statements))


def check_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate payment postings in the ledger."""
    return anomalies.find_duplicate_postings(Dataset(spark, data_dir).ledger)


def check_fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprints shared by different clients or accounts."""
    data = Dataset(spark, data_dir)
    return anomalies.find_fingerprint_collisions(
        union_sources(data.ledger, data.statements)
    )


def check_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement files that were redelivered under a new name."""
    return anomalies.find_duplicate_files(Dataset(spark, data_dir).statement_lines)


def _check_loads(
    data: Dataset,
    tables: Iterable[TableRules],
    check: Callable[[DataFrame, TableRules], DataFrame],
) -> DataFrame:
    return union_by_name(
        check(data.read(table.load_name), table).select(
            lit(table.load_name).alias("source_table"), "*"
        )
        for table in tables
    )
