"""Registry of factories, keyed by job name, that build streaming jobs for an input dataset."""

from collections.abc import Callable
from datetime import date

from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Namespace
from tallyhouse.streaming.base import StreamJob
from tallyhouse.streaming.brokerage import DepositSegments, FirstDeposits, Funnel
from tallyhouse.streaming.ingestion import OperationValidation, StatementStaging
from tallyhouse.streaming.reconciliation import Reconciliation, UnconfirmedAlerts
from tallyhouse.streaming.totals import ClientTotals, GatewayVolume

STREAM_JOBS: dict[str, Callable[[Namespace, Dataset, date], StreamJob]] = {
    "stage_statements": lambda namespace, dataset, as_of: StatementStaging(namespace),
    "validate_operations": lambda namespace, dataset, as_of: OperationValidation(
        namespace, dataset.logins
    ),
    "client_totals": lambda namespace, dataset, as_of: ClientTotals(namespace),
    "gateway_daily_volume": lambda namespace, dataset, as_of: GatewayVolume(namespace),
    "deposit_segments": lambda namespace, dataset, as_of: DepositSegments(
        namespace, dataset.logins
    ),
    "first_deposits": lambda namespace, dataset, as_of: FirstDeposits(
        namespace, dataset.logins
    ),
    "funnel": lambda namespace, dataset, as_of: Funnel(
        namespace, dataset.logins, as_of
    ),
    "reconcile": lambda namespace, dataset, as_of: Reconciliation(namespace),
    "unconfirmed_alerts": lambda namespace, dataset, as_of: UnconfirmedAlerts(
        namespace
    ),
}
