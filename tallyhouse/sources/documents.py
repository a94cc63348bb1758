"""Build and parse the ``{"items": [...]}`` JSON documents used by the totals service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    from_json,
    get,
    lit,
    sha1,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.schemas import TEXT, TOTALS, build_schema

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def document_schema(item_schema: StructType = TOTALS) -> StructType:
    """Return the schema of a document whose ``items`` array has ``item_schema`` elements."""
    return build_schema(items=ArrayType(item_schema))


def pack_items(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Collect rows into one document per ``group_by`` key. Groups must be bounded in size."""
    items = sort_array(collect_list(struct(df.columns)))
    return df.groupBy(*group_by).agg(items.alias("items")).select("items")


def with_items(
    documents: DataFrame, column: str = "body", item_schema: StructType = TOTALS
) -> DataFrame:
    """Add ``items``, which is null unless ``column`` is one JSON object with an items array.

    ``from_json`` ignores anything after the first value. To detect trailing or truncated content,
    the text is wrapped in an array and accepted only if the second element parses as a sentinel.
    The sentinel holds the text's own hash, so the text cannot forge it.
    """
    digest = sha1(column)
    wrapped = concat(
        lit("["), col(column), lit(',{"end_of_text":"'), digest, lit('"}]')
    )
    schema = ArrayType(build_schema(document_schema(item_schema), end_of_text=TEXT))
    parsed = col("parsed")
    is_complete = (size(parsed) == 2) & (get(parsed, 1)["end_of_text"] == digest)
    # The explode blocks predicate pushdown, so downstream filters do not reparse the JSON.
    return documents.select(
        "*", explode(array(from_json(wrapped, schema, _STRICT_JSON))).alias("parsed")
    ).select(
        *documents.columns, when(is_complete, get(parsed, 0)["items"]).alias("items")
    )


def flatten_items(
    documents: DataFrame, column: str = "body", item_schema: StructType = TOTALS
) -> DataFrame:
    """Explode each document into one typed row per item, keeping its other columns."""
    passthrough_columns = [name for name in documents.columns if name != column]
    return (
        with_items(documents, column, item_schema)
        .select(*passthrough_columns, explode("items").alias("item"))
        .filter(col("item").isNotNull())
        .select(*passthrough_columns, "item.*")
    )


def flatten_items_with_errors(
    documents: DataFrame, column: str = "body", item_schema: StructType = TOTALS
) -> DataFrame:
    """Like :func:`flatten_items`, but also emit an ``is_unreadable`` row per malformed document.

    Only these error rows retain the raw text. A document with an empty items array is valid.
    """
    is_unreadable = col("items").isNull()
    return (
        with_items(documents, column, item_schema)
        .withColumns(
            {column: when(is_unreadable, col(column)), "is_unreadable": is_unreadable}
        )
        .select(
            *documents.columns, "is_unreadable", explode_outer("items").alias("item")
        )
        .filter(col("is_unreadable") | col("item").isNotNull())
        .select(*documents.columns, "is_unreadable", "item.*")
    )
