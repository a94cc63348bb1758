"""History of each ledger row's confirmed or disputed status across gateway payment corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct, when

from tallyhouse.functions.amounts import Number
from tallyhouse.functions.dates import truncate_to_date
from tallyhouse.functions.fingerprints import fingerprint
from tallyhouse.operators.matching import DEFAULT_TOLERANCE, find_matching_pairs
from tallyhouse.operators.running import with_next_value
from tallyhouse.operators.skew import join_aggregated, union_by_name
from tallyhouse.schemas import TRANSACTION_COLUMNS
from tallyhouse.sources.gateway import CORRECTION, PAYMENT, of_type
from tallyhouse.sources.workspace import materialize


def status_history(
    ledger: DataFrame, messages: DataFrame, tolerance: Number | None = DEFAULT_TOLERANCE
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per distinct ledger row and ``status`` period.

    An id's current version is its latest complete payment or correction, with ties broken by the
    highest message id. From the first version on, a row is ``confirmed`` while it matches the
    current version and ``disputed`` otherwise. A period runs from ``valid_from`` until ``valid_to``
    (null for the current period), and ``message_id`` identifies the version that started it.

    A status can change only when a matching version starts or ends, so a row is never compared
    with the other versions of a hot id.
    """
    ledger_rows = materialize(ledger.select(*TRANSACTION_COLUMNS).distinct())
    version_start = struct(col("received_at").alias("valid_from"), "message_id").alias(
        "moment"
    )
    versions = (
        of_type(messages, PAYMENT, CORRECTION)
        .dropna()
        .groupBy("id", "received_at")
        .agg(F.max(struct("message_id", *TRANSACTION_COLUMNS)).alias("latest"))
        .select("received_at", "latest.*")
        .select(*TRANSACTION_COLUMNS, version_start)
    )
    day_block = truncate_to_date("moment.valid_from")
    versions = materialize(with_next_value(versions, ["id"], "moment", day_block))
    intervals = versions.withColumn("span", struct("moment", "next"))
    hashed_dfs = (
        df.withColumn("hash_val", fingerprint()) for df in (ledger_rows, intervals)
    )
    boundary_events = [
        struct(col(boundary).alias("moment"), lit(delta).alias("step"))
        for boundary, delta in (("span.moment", 1), ("span.next", -1))
    ]
    matches = find_matching_pairs(*hashed_dfs, tolerance, "span")
    first_versions = versions.groupBy("id").agg(F.min("moment").alias("moment"))
    status_changes = (
        union_by_name(
            [
                matches.select(
                    *TRANSACTION_COLUMNS, inline(array(boundary_events))
                ).dropna(),
                join_aggregated(ledger_rows, first_versions, ["id"], "inner"),
            ]
        )
        .groupBy(*TRANSACTION_COLUMNS, "moment")
        .agg(
            F.sum("step").alias("change"),
            bool_or(col("step").isNull()).alias("is_first"),
        )
        .filter("is_first OR change != 0")
    )
    return with_next_value(
        status_changes, TRANSACTION_COLUMNS, "moment", day_block
    ).select(
        *TRANSACTION_COLUMNS,
        "moment.valid_from",
        col("next.valid_from").alias("valid_to"),
        when(col("change") > 0, "confirmed").otherwise("disputed").alias("status"),
        "moment.message_id",
    )
