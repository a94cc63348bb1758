"""End-to-end bank job: reconcile transactions, report breaks and publish client totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tallyhouse.functions.amounts import Number
from tallyhouse.jobs.parallel import run_concurrently
from tallyhouse.jobs.reconciliation import bank_sources, reconcile_sources
from tallyhouse.jobs.totals import describe_export, export_totals
from tallyhouse.operators.comparison import is_from_source
from tallyhouse.operators.controls import find_breaks
from tallyhouse.operators.matching import DEFAULT_TOLERANCE
from tallyhouse.operators.skew import union_by_name
from tallyhouse.schemas import (
    LEDGER_ADAPTER_ID,
    LONG,
    STAGED,
    STATEMENTS_ADAPTER_ID,
    TOTAL,
    build_schema,
)
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Namespace

_SUMMARY_SCHEMA = build_schema(
    staged_rows=LONG,
    reconciled_rows=LONG,
    reconciled_amount=TOTAL,
    bank_breaks=LONG,
    statement_breaks=LONG,
    published_items=LONG,
    published_amount=TOTAL,
)


def run_bank_report(
    inputs: Dataset, namespace: Namespace, tolerance: Number | None = DEFAULT_TOLERANCE
) -> DataFrame:
    """Stage the ledger and statements, then derive every output from the same staging table.

    New matches are appended to ``reconciled``, while ``exceptions`` and the JSON documents in
    ``totals_export`` are overwritten. Returns a per-client summary of the written outputs.
    """
    reconciled = reconcile_sources(namespace, bank_sources(inputs), tolerance)
    staged = namespace.table("staging", STAGED).read()
    source_dfs = staged.filter(is_from_source(LEDGER_ADAPTER_ID)), staged.filter(
        is_from_source(STATEMENTS_ADAPTER_ID)
    )
    exceptions, export = run_concurrently(
        namespace.spark,
        lambda: namespace.save("exceptions", find_breaks(*source_dfs, tolerance)),
        lambda: export_totals(namespace, staged),
    )
    metric_dfs = [
        staged.withColumn("staged_rows", lit(1)),
        reconciled.withColumns(
            {"reconciled_rows": lit(1), "reconciled_amount": col("amount")}
        ),
        exceptions.withColumns(
            {
                "bank_breaks": is_from_source(LEDGER_ADAPTER_ID).cast("int"),
                "statement_breaks": is_from_source(STATEMENTS_ADAPTER_ID).cast("int"),
            }
        ),
        describe_export(export).withColumnsRenamed(
            {"item_count": "published_items", "total_amount": "published_amount"}
        ),
    ]
    sum_exprs = (
        zeroifnull(F.sum(c.name)).cast(c.dataType).alias(c.name)
        for c in _SUMMARY_SCHEMA
    )
    return union_by_name(metric_dfs).groupBy("client_id").agg(*sum_exprs)
