"""The common output schema for all source readers.

An entry is `(source_object, outcome, reason, record)`. Each record of a valid file or table is
one entry, with its fields stored as a map of source key to string. This lets source schemas differ
and preserves values such as `007`. An object without records produces one entry with a null
record, which marks it as empty or gives the rejection reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from caredesk.functions.text import strip_byte_order_mark

LANDED = "landed"
EMPTY = "empty"
REJECTED = "rejected"
ENTRY_SCHEMA = (
    "source_object string, outcome string, reason string, record map<string,string>"
)
NOT_UTF8_REASON = "the content is not UTF-8 text"


def decode_objects(bodies: DataFrame) -> DataFrame:
    """Return `(object_key, failure, text)` for whole objects, stripping any byte order mark."""
    return bodies.select(
        "object_key", "failure", strip_byte_order_mark("body").alias("text")
    )


def as_entries(records: DataFrame) -> DataFrame:
    """Convert `(object_key, reason, record)` file rows to entries, deriving each `outcome`."""
    return records.selectExpr(
        "object_key AS source_object",
        f"""CASE WHEN reason IS NOT NULL THEN '{REJECTED}'
                 WHEN record IS NULL THEN '{EMPTY}'
                 ELSE '{LANDED}' END AS outcome""",
        "reason",
        "record",
    )


def summarize_object_outcomes(
    entries: DataFrame, *extra_group_columns: Column
) -> DataFrame:
    """Return one row per object with its outcome, rejection reason and record count."""
    return entries.groupBy(
        "source_object", "outcome", "reason", *extra_group_columns
    ).agg(expr("count(record) AS rows_landed"))
