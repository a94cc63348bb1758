"""Queries that aggregate, export and import transaction totals by bank client."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.reconciliation import bank_sources
from tallyhouse.jobs.staging import reload_staging
from tallyhouse.jobs.totals import (
    IncrementalTotals,
    create_totals_view,
    describe_export,
    export_totals,
    import_totals,
)
from tallyhouse.jobs.upserts import TotalsSnapshot
from tallyhouse.operators import totals
from tallyhouse.operators.comparison import union_sources
from tallyhouse.plans.periods import DELIVERY_CUTOFFS, split_into_batches
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Namespace


def client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read a view that sums staged amounts by client, day of month and month."""
    namespace = Namespace.scratch(spark, "totals")
    staging = reload_staging(namespace, bank_sources(Dataset(spark, data_dir)))
    return spark.table(create_totals_view(namespace, staging))


def client_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored totals from the ledger and three statement batches.

    The last batch is replayed to exercise idempotency.
    """
    data = Dataset(spark, data_dir)
    incremental_totals = IncrementalTotals(Namespace.scratch(spark, "totals"))
    statement_batches = split_into_batches(
        data.statements, "delivered_at", DELIVERY_CUTOFFS
    )
    for batch_id, batch_df in enumerate([data.ledger, *statement_batches]):
        incremental_totals.refresh(batch_df, batch_id)
    incremental_totals.refresh(statement_batches[-1], len(statement_batches))
    return incremental_totals.table.read()


def client_trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing 90-day totals for each client."""
    return totals.trailing_totals(Dataset(spark, data_dir).ledger)


def reconciled_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reconciled ledger rows to day, month, client and grand totals."""
    data = Dataset(spark, data_dir)
    return totals.reconciled_rollup(data.ledger, data.statements)


def linked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clients sharing account numbers, with a total for each."""
    return totals.linked_clients(Dataset(spark, data_dir).ledger)


def totals_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export totals as one JSON document per client and read the documents back."""
    data = Dataset(spark, data_dir)
    namespace = Namespace.scratch(spark, "totals")
    return describe_export(
        export_totals(namespace, union_sources(data.ledger, data.statements))
    )


def totals_json_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved totals service responses into typed rows, quarantining malformed responses."""
    responses_df = Dataset(spark, data_dir).responses
    return import_totals(Namespace.scratch(spark, "totals"), responses_df).drop(
        "fetched_at"
    )


def totals_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest fetched total per client, day and month, and return the snapshot."""
    snapshot = TotalsSnapshot(Namespace.scratch(spark, "totals"))
    snapshot.apply(Dataset(spark, data_dir).responses)
    return snapshot.table.read()
