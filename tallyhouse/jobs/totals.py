"""Export client totals and import totals from external sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, size
from pyspark.sql.types import IntegerType

from tallyhouse.functions.amounts import total
from tallyhouse.operators.totals import DAY_MONTH_TOTALS, client_totals
from tallyhouse.schemas import TOTAL, TOTALS, TOTALS_KEY, build_schema
from tallyhouse.sources.documents import (
    document_schema,
    flatten_items_with_errors,
    pack_items,
    with_items,
)
from tallyhouse.sources.tables import Namespace, Table


def create_totals_view(
    namespace: Namespace, staging: Table, name: str = "client_totals"
) -> str:
    """Create a totals view over ``staging``, ordered by client, and return its name."""
    totals_sql = DAY_MONTH_TOTALS.format(transactions=staging.name)
    columns = ", ".join(TOTALS.names)
    return namespace.create_view(
        name, f"SELECT {columns} FROM ({totals_sql}) ORDER BY client_id"
    )


def export_totals(
    namespace: Namespace, transactions: DataFrame, name: str = "totals_export"
) -> Table:
    """Write one document per client as JSON Lines, overwriting the previous export.

    A client has at most 366 totals, so documents stay small regardless of transaction volume.
    """
    export = namespace.table(name, document_schema(), "json")
    export.replace(pack_items(client_totals(transactions), ["client_id"]))
    return export


def describe_export(export: Table) -> DataFrame:
    """Return each raw exported ``document`` with its client id, item count and total amount."""
    documents = export.spark.read.text(export.folder.path, recursiveFileLookup=True)
    items = col("items")
    total_amount = aggregate(
        items["total_amount"], lit(0).cast(TOTAL), lambda acc, x: (acc + x).cast(TOTAL)
    )
    return with_items(documents.toDF("document"), "document").select(
        items[0]["client_id"].alias("client_id"),
        size(items).cast("long").alias("item_count"),
        total_amount.alias("total_amount"),
        "document",
    )


def import_totals(
    namespace: Namespace, responses: DataFrame, name: str = "imported_totals"
) -> DataFrame:
    """Overwrite the table ``name`` with the items from saved responses and return its contents.

    Responses without a parseable items array overwrite ``<name>_quarantine``.
    """
    items_table = namespace.table(
        name, build_schema(responses.drop("body").schema, TOTALS)
    )
    quarantine = namespace.table(f"{name}_quarantine", responses.schema)
    items_table.load(
        flatten_items_with_errors(responses), col("is_unreadable"), quarantine
    )
    return items_table.read()


class IncrementalTotals:
    """A client totals table updated incrementally with each batch, avoiding a full recompute."""

    def __init__(self, namespace: Namespace, name: str = "stored_totals"):
        schema = build_schema(TOTALS, last_refresh=IntegerType())
        self.table = namespace.keyed_table(name, schema, TOTALS_KEY, compact_after=16)

    def refresh(self, transactions: DataFrame, batch_id: int) -> None:
        """Add transactions to the totals. Idempotent for a given ``batch_id``."""
        deltas = client_totals(transactions).withColumn("last_refresh", lit(batch_id))
        self.table.accumulate(
            deltas, {"total_amount": total, "last_refresh": F.max}, batch_id
        )
