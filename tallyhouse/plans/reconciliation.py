"""Queries that reconcile the ledger against the statements and the gateway feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import IntegerType

from tallyhouse.jobs.bank import run_bank_report
from tallyhouse.jobs.reconciliation import (
    OpenItems,
    append_matches,
    bank_sources,
    reconcile_sources,
)
from tallyhouse.jobs.staging import reload_staging
from tallyhouse.operators import controls, leftovers, matching, settlements
from tallyhouse.operators.closest_pairing import ClosestPairing
from tallyhouse.operators.matching import DEFAULT_TOLERANCE
from tallyhouse.operators.status_history import status_history
from tallyhouse.plans.periods import DELIVERY_CUTOFFS, REPORTING_DAY, split_into_batches
from tallyhouse.schemas import (
    GATEWAY_ADAPTER_ID,
    LEDGER_ADAPTER_ID,
    STATEMENTS_ADAPTER_ID,
    TRANSACTIONS,
    build_schema,
)
from tallyhouse.sources import gateway
from tallyhouse.sources.adapters import StatementSource, TableSource
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Namespace
from tallyhouse.sources.workspace import materialize


def recon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ledger and statements, reconcile with a 10% tolerance, and save the matches."""
    namespace = Namespace.scratch(spark, "reconciliation")
    reconciled_df = reconcile_sources(namespace, bank_sources(Dataset(spark, data_dir)))
    return reconciled_df.select(TRANSACTIONS.names)


def recon_job_many_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile against the statements, then add the gateway feed to match the remaining IDs."""
    data = Dataset(spark, data_dir)
    namespace = Namespace.scratch(spark, "reconciliation")
    sources = {
        LEDGER_ADAPTER_ID: TableSource(data.ledger, "bank_transactions"),
        STATEMENTS_ADAPTER_ID: StatementSource(data.statement_lines),
    }
    reconcile_sources(namespace, sources)
    gateway_source = TableSource(data.gateway, "gateway_messages")
    return reconcile_sources(namespace, sources | {GATEWAY_ADAPTER_ID: gateway_source})


def recon_clean_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each matched row before and after a reset and an exact-match rerun."""
    namespace = Namespace.scratch(spark, "reconciliation")
    sources = bank_sources(Dataset(spark, data_dir))
    before = reconcile_sources(namespace, sources, DEFAULT_TOLERANCE)
    before = materialize(
        before.groupBy(TRANSACTIONS.names).agg(count("*").alias("rows_before"))
    )
    after = reconcile_sources(namespace, sources, tolerance=None, reset=True)
    after = after.groupBy(TRANSACTIONS.names).agg(count("*").alias("rows_after"))
    return before.join(after, TRANSACTIONS.names, "full").fillna(
        0, ["rows_before", "rows_after"]
    )


def recon_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each ledger row's gateway status (confirmed or disputed)."""
    data = Dataset(spark, data_dir)
    return status_history(data.ledger, data.gateway)


def bank_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile, save the breaks, publish the totals, and summarize all three steps by client."""
    return run_bank_report(Dataset(spark, data_dir), Namespace.scratch(spark, "bank"))


def recon_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append matches from an exact run and two tolerance runs to one table, tagged by run."""
    namespace = Namespace.scratch(spark, "reconciliation")
    staged_df = reload_staging(namespace, bank_sources(Dataset(spark, data_dir))).read()
    target = namespace.table(
        "reconciled", build_schema(TRANSACTIONS, run_no=IntegerType())
    )
    for run_no, tolerance in enumerate(
        [None, DEFAULT_TOLERANCE, DEFAULT_TOLERANCE], start=1
    ):
        append_matches(target, staged_df, tolerance, run_no=run_no)
    return target.read()


def recon_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ledger row with the statement batch that first matched it, if any."""
    data = Dataset(spark, data_dir)
    open_items = OpenItems(Namespace.scratch(spark, "reconciliation"))
    open_items.add(data.ledger)
    batches = split_into_batches(data.statements, "delivered_at", DELIVERY_CUTOFFS)
    for batch_id, batch_df in enumerate(batches, start=1):
        open_items.confirm(batch_df, batch_id)
    return open_items.ledger()


def reconcile_many_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the ledger against the statements and gateway feed, tagging each match by source."""
    data = Dataset(spark, data_dir)
    sources = {
        LEDGER_ADAPTER_ID: data.ledger,
        STATEMENTS_ADAPTER_ID: data.statements,
        GATEWAY_ADAPTER_ID: data.gateway.dropna(),
    }
    return matching.reconcile(
        matching.stage(sources), DEFAULT_TOLERANCE, primary=LEDGER_ADAPTER_ID
    )


def recon_tolerance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs that match within tolerance but not exactly, with the write-off amount."""
    data = Dataset(spark, data_dir)
    return matching.find_tolerance_pairs(data.ledger, data.statements)


def recon_field_tolerances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match ledger rows to gateway payments using per-field tolerances.

    Timestamps may differ by up to one day, account numbers by one edit, and amounts by 10%.
    """
    data = Dataset(spark, data_dir)
    return matching.find_field_tolerance_pairs(
        data.ledger, gateway.complete_payments(data.gateway)
    )


def recon_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the unmatched rows from both sources, each with its break reason."""
    data = Dataset(spark, data_dir)
    breaks_df = controls.find_breaks(data.ledger, data.statements)
    return Namespace.scratch(spark, "reconciliation").save("exceptions", breaks_df)


def recon_daily_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, matched and unmatched row counts and amounts by source and day."""
    data = Dataset(spark, data_dir)
    return controls.daily_control_totals(data.ledger, data.statements)


def recon_break_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unmatched ledger rows by client and age bucket as of the reporting date."""
    data = Dataset(spark, data_dir)
    return controls.break_aging(data.ledger, data.statements, REPORTING_DAY)


def recon_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ledger match counts and matched amounts at each of seven tolerance levels."""
    data = Dataset(spark, data_dir)
    return controls.tolerance_sweep(data.ledger, data.statements)


def recon_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the surplus rows that remain after one-to-one matching."""
    data = Dataset(spark, data_dir)
    return controls.find_surplus_rows(data.ledger, data.statements)


def recon_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ledger and statement totals by account and month."""
    data = Dataset(spark, data_dir)
    return controls.reconcile_account_totals(data.ledger, data.statements)


def recon_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs whose amounts differ across the three sources, with the outlier source, if any."""
    data = Dataset(spark, data_dir)
    payments_df = gateway.of_type(data.gateway, gateway.PAYMENT)
    return controls.reconcile_three_way(data.ledger, data.statements, payments_df)


def recon_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ledger rows paid in instalments against their gateway instalment totals."""
    data = Dataset(spark, data_dir)
    instalments_df = gateway.of_type(data.gateway, gateway.INSTALMENT)
    return controls.reconcile_instalments(data.ledger, instalments_df)


def recon_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 50 transaction IDs per month."""
    return controls.audit_sample(Dataset(spark, data_dir).ledger)


def recon_rekeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched ledger and statement rows that have the same content but different IDs."""
    data = Dataset(spark, data_dir)
    return leftovers.rekeyed_pairs(data.ledger, data.statements)


def recon_closest_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each gateway payment that has no ID with the closest unmatched ledger row."""
    data = Dataset(spark, data_dir)
    return ClosestPairing().pair(data.ledger, data.gateway)


def recon_settlement_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each lump-sum settlement to the subset of unmatched ledger rows that sums to it."""
    data = Dataset(spark, data_dir)
    return settlements.match_settlements(data.ledger, data.gateway)
