"""Load the brokerage tables with constraint validation and write the brokerage reports."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from tallyhouse import rules
from tallyhouse.jobs.parallel import run_concurrently
from tallyhouse.operators import deposits, funnel
from tallyhouse.operators.activity import LOOKBACK_DAYS, join_users
from tallyhouse.operators.constraints import (
    LOAD_ID,
    LOADED,
    VERDICT,
    TableRules,
    cast_to_schema,
    with_validation_status,
)
from tallyhouse.operators.skew import union_by_name
from tallyhouse.sources.dataset import BrokerageTables, Dataset
from tallyhouse.sources.tables import Namespace, Table

# The three brokerage namespaces, mapped to the rules for their tables.
NAMESPACES = {
    "accounts": (rules.USERS, rules.LOGINS),
    "billing": (rules.OPERATIONS,),
    "trading": (rules.TRADES,),
}


class LoadResult(NamedTuple):
    """The loaded tables, the validation status of every incoming row, and the quarantined rows."""

    tables: BrokerageTables
    verdicts: DataFrame
    quarantine: DataFrame


def recreate_tables(namespace: Namespace) -> dict[str, Table]:
    """Drop and recreate the three child namespaces of ``namespace`` and their four typed tables."""
    tables = {}
    for name, namespace_rules in NAMESPACES.items():
        child = namespace.child(name).recreate()
        tables |= {
            table.name: child.table(table.name, table.schema)
            for table in namespace_rules
        }
    return tables


def load_brokerage(
    namespace: Namespace, existing: BrokerageTables, incoming: BrokerageTables
) -> LoadResult:
    """Rebuild the tables from the ``existing`` rows and the ``incoming`` rows that pass validation.

    Rejected rows are written to the ``quarantine`` table as JSON, with their validation status.
    """
    spark = namespace.spark
    tables = recreate_tables(namespace)
    validated_dfs, merged_dfs = {}, {}

    def validate(table: TableRules) -> None:
        existing_df = getattr(existing, table.name)
        parent_df = (
            merged_dfs[table.foreign_key.parent.name] if table.foreign_key else None
        )
        validated_df = with_validation_status(
            getattr(incoming, table.name), table, existing_df, parent_df
        )
        validated_dfs[table.load_name] = namespace.save(table.load_name, validated_df)
        accepted_df = validated_dfs[table.load_name].filter(col(VERDICT) == LOADED)
        merged_dfs[table.name] = union_by_name(
            [existing_df, cast_to_schema(accepted_df, table.schema)]
        )

    validate(rules.USERS)
    validate(rules.LOGINS)
    run_concurrently(
        spark, partial(validate, rules.OPERATIONS), partial(validate, rules.TRADES)
    )
    validation_log = union_by_name(
        df.select(
            lit(name).alias("source_table"),
            LOAD_ID,
            VERDICT,
            to_json(struct(df.drop(LOAD_ID, VERDICT).columns)).alias("offered_row"),
        )
        for name, df in validated_dfs.items()
    )
    quarantine, *_ = run_concurrently(
        spark,
        partial(
            namespace.save, "quarantine", validation_log.filter(col(VERDICT) != LOADED)
        ),
        *(partial(table.replace, merged_dfs[name]) for name, table in tables.items()),
    )
    loaded_tables = BrokerageTables(
        **{name: table.read() for name, table in tables.items()}
    )
    return LoadResult(loaded_tables, validation_log.drop("offered_row"), quarantine)


def write_reports(
    namespace: Namespace,
    tables: BrokerageTables,
    as_of: date | None = None,
    days: int = LOOKBACK_DAYS,
) -> dict[str, DataFrame]:
    """Overwrite the four report tables and return their contents, keyed by table name."""
    reports = {
        "funnel_sequence": funnel.sequence_funnel(*tables, as_of, days),
        "funnel_first_touch": funnel.first_touch_funnel(*tables, as_of, days),
        "deposit_segments": deposits.segments(
            tables.users, tables.logins, tables.operations
        ),
        "first_deposits": deposits.first_deposits(tables.logins, tables.operations),
    }
    writes = [partial(namespace.save, name, df) for name, df in reports.items()]
    return dict(zip(reports, run_concurrently(namespace.spark, *writes)))


def run_brokerage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date | None = None,
    namespace_name: str = "brokerage",
) -> DataFrame:
    """Load the tables, write the reports and return a summary of the reports by country."""
    inputs = Dataset(spark, input_dir)
    namespace = Namespace(spark, namespace_name, output_dir)
    tables = load_brokerage(namespace, inputs.brokerage, inputs.loads).tables
    reports = write_reports(namespace, tables, as_of)
    summary = reports["deposit_segments"]
    for country_metrics in (
        reports["funnel_sequence"].withColumnRenamed("avg_diff", "sequence_avg_diff"),
        reports["funnel_first_touch"].withColumnRenamed(
            "avg_diff", "first_touch_avg_diff"
        ),
        join_users(tables.users, reports["first_deposits"].groupBy("user_uid").count())
        .groupBy("country")
        .agg(F.sum("count").alias("first_deposit_rows")),
    ):
        summary = summary.join(country_metrics, "country", "left")
    return summary.fillna({"first_deposit_rows": 0})


def backfill_funnel(
    namespace: Namespace, tables: BrokerageTables, start_date: date, end_date: date
) -> DataFrame:
    """Backfill ``funnel_history`` for an inclusive date range, leaving other dates unchanged."""
    backfill_df = funnel.daily_funnel_snapshots(*tables, start_date, end_date)
    history = namespace.table("funnel_history", backfill_df.schema)
    unchanged_df = history.read().filter(~col("as_of").between(start_date, end_date))
    history.replace(unchanged_df.unionByName(backfill_df))
    return history.read()
