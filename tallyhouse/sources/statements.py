"""Read and parse CSV statement files.

The first line of a file is its header. Each remaining line is parsed independently and is either a
valid record or malformed. A field either contains no double quotes or is fully quoted with inner
quotes doubled. Spark's CSV reader tolerates invalid quoting instead of rejecting it, so lines are
validated against the expected layout with a single regular expression.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from tallyhouse.functions.dates import to_utc
from tallyhouse.schemas import (
    ACCOUNT_LENGTH,
    AMOUNT,
    ID_DIGITS,
    STATEMENT_LINES,
    TRANSACTION_COLUMNS,
)
from tallyhouse.sources.workspace import materialize

HEADER_LINE = 1


def _optionally_quoted_pattern(pattern: str) -> str:
    return f'{pattern}|"{pattern}"'


_INTEGER_PATTERN = _optionally_quoted_pattern(rf" *+[+-]?[0-9]{{1,{ID_DIGITS}}} *+")

# Regex for each field of a record, in column order. Extra trailing fields are ignored.
FIELD_PATTERNS = {
    "id": _INTEGER_PATTERN,
    "client_id": _INTEGER_PATTERN,
    "account_number": rf'[^",]{{1,{ACCOUNT_LENGTH}}}|"(?:[^"]|""){{1,{ACCOUNT_LENGTH}}}"',
    "transaction_date": _optionally_quoted_pattern(
        r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    ),
    "amount": _optionally_quoted_pattern(
        r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
    ),
}
_IGNORED_FIELDS_PATTERN = r'(?:,(?:"(?:[^"]++|"")*+"|[^",]*+))*+'
_RECORD_PATTERN = (
    ",".join(f"({pattern})" for pattern in FIELD_PATTERNS.values())
    + _IGNORED_FIELDS_PATTERN
)


def read_statement_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as numbered lines.

    ``delivered_at`` is the file's modification time in UTC. Large files are read in splits, and
    only the per-split line counts are shuffled.
    """
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            to_utc("_metadata.file_modification_time").alias("delivered_at"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = materialize(
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_name", "split", (running_count - col("last_position")).alias("offset")
        )
    )
    return (
        lines.join(offsets, ["file_name", "split"])
        .withColumn("line_no", col("position") + col("offset"))
        .select(STATEMENT_LINES.names)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed transaction columns and the ``is_record`` and ``is_malformed`` flags.

    Both flags are false for headers. The transaction columns are meaningful only where
    ``is_record`` is true. Also supports streaming DataFrames.
    """
    # Only the account can contain commas, so put it last. Unmatched lines yield five empty fields.
    reordered = regexp_replace(
        "line_text", rf"(?s)\A(?:{_RECORD_PATTERN}\z|.*)", "$1,$2,$4,$5,$3"
    )
    fields = col("fields")
    account = fields[4]
    record = struct(
        _unquote(fields[0]).try_cast("long").alias("id"),
        _unquote(fields[1]).try_cast("long").alias("client_id"),
        replace(_unquote(account), lit('""'), lit('"')).alias("account_number"),
        _unquote(fields[2])
        .try_cast("date")
        .cast("timestamp_ntz")
        .alias("transaction_date"),
        _amount(_unquote(fields[3])).alias("amount"),
    )
    is_data = col("line_no") != HEADER_LINE
    is_valid = col("transaction_date").isNotNull() & col("amount").isNotNull()
    # The inline generator blocks predicate pushdown, so each line is parsed only once.
    return (
        lines.withColumn("fields", split(reordered, ",", len(FIELD_PATTERNS)))
        .select(*lines.columns, inline(array(when(account != "", record))))
        .withColumns(
            {"is_record": is_data & is_valid, "is_malformed": is_data & ~is_valid}
        )
    )


def parse_statement_records(lines: DataFrame) -> DataFrame:
    """Parse valid lines into transactions with their file name, line number and delivery time."""
    return (
        parse_lines(lines)
        .filter("is_record")
        .select("file_name", "line_no", "delivered_at", *TRANSACTION_COLUMNS)
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines that fail to parse, unchanged."""
    return parse_lines(lines).filter("is_malformed").select(lines.columns)


def _unquote(field: Column) -> Column:
    unquoted = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), unquoted).otherwise(field)


def _amount(text: Column) -> Column:
    """Cast ``text`` to the amount type, returning null on overflow.

    Underflow is detected with a cast to double, because rescaling a value such as
    ``1e-999999999`` as an exact decimal takes minutes.
    """
    underflows = F.abs(text.try_cast("double")) < 10 ** -(AMOUNT.scale + 1)
    return when(underflows, lit(0).cast(AMOUNT)).otherwise(text.try_cast(AMOUNT))
