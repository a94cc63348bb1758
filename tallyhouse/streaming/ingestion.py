"""Streaming jobs that validate incoming rows and load or quarantine them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse import rules, schemas
from tallyhouse.operators.constraints import (
    LOAD_ID,
    LOADED,
    VERDICT,
    cast_to_schema,
    with_validation_status,
)
from tallyhouse.operators.matching import to_staging_schema
from tallyhouse.operators.skew import union_by_name
from tallyhouse.schemas import LONG, TEXT, build_schema
from tallyhouse.sources.statements import parse_lines
from tallyhouse.sources.tables import Namespace
from tallyhouse.sources.workspace import cached
from tallyhouse.streaming.base import StreamJob


class StatementStaging(StreamJob):
    """Stages statement records with their fingerprints and quarantines malformed lines."""

    inputs = ("statement_lines",)

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        lineage_schema = build_schema(file_name=TEXT, line_no=LONG, adapterid=LONG)
        schema = build_schema(lineage_schema, schemas.TRANSACTIONS, hash_val=TEXT)
        self.staging = namespace.table("staged_statements", schema)
        self.quarantine = namespace.table(
            "staged_statements_quarantine", schemas.STATEMENT_LINES
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_lines(lines)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.staging.append(
                to_staging_schema(
                    batch_df.filter("is_record"), schemas.STATEMENTS_ADAPTER_ID
                ),
                batch_id,
            )
            self.quarantine.append(batch_df.filter("is_malformed"), batch_id)

    def result(self) -> DataFrame:
        return self.staging.read()


class OperationValidation(StreamJob):
    """Loads incoming operations that satisfy all constraints and quarantines the rest."""

    inputs = ("operation_loads",)

    def __init__(self, namespace: Namespace, logins: DataFrame):
        super().__init__(namespace)
        self.logins = logins
        self.operations = namespace.table(
            "operations", build_schema(schemas.OPERATIONS, load_id=LONG)
        )
        self.quarantine = namespace.table(
            "operations_quarantine", build_schema(schemas.OPERATION_LOADS, verdict=TEXT)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col(VERDICT) == LOADED
        with cached(
            with_validation_status(batch_df, rules.OPERATIONS, parents=self.logins)
        ) as validated_df:
            self.operations.append(
                cast_to_schema(validated_df.filter(is_valid), schemas.OPERATIONS),
                batch_id,
            )
            self.quarantine.append(validated_df.filter(~is_valid), batch_id)

    def result(self) -> DataFrame:
        loaded = self.operations.read().select(
            LOAD_ID, lit(LOADED).alias(VERDICT), "operation_date", "amount"
        )
        return union_by_name([loaded, self.quarantine.read().select(LOAD_ID, VERDICT)])
