"""Parse timestamps, dates and numbers from strings. Unparseable values become null.

Spark's casts accept more than the feeds allow, such as `2025-11` or padded strings, so a regex
validates the format first and the cast then checks that the date and time are valid.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull

from caredesk.functions.times import EPOCH, MICROSECOND

ColumnParser = Callable[[str], Column]

# Group 1 captures a full date with an optional time, excluding any time zone suffix.
_TIME_PATTERN = r"^((?!0000)\d{4}-\d\d-\d\d(?:\z|[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))(?:Z|[+-]\d\d:\d\d)?\z"
# Fast path: most values are `YYYY-MM-DD HH:MM:SS`, which matches faster and needs no extraction.
_PLAIN_TIME_PATTERN = r"^[1-9]\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
_EPOCH_PATTERN = r"^\d+\z"
_NUMBER_PATTERN = r"^[+-]?\d+(?:\.\d+)?\z"


def read_time(text: str) -> Column:
    """Parse an ISO date with an optional time. A time zone suffix is dropped without conversion."""
    return expr(_parse_timestamp_sql(text))


def read_date(text: str) -> Column:
    """Parse the same formats as `read_time` and keep only the date."""
    return expr(f"CAST({_parse_timestamp_sql(text)} AS DATE)")


def read_stamp(text: str) -> Column:
    """Parse the `read_time` formats or an epoch value, inferring its unit from its magnitude."""
    number = f"try_cast({text} AS BIGINT)"
    return expr(f"""
        CASE
            WHEN contains({text}, '-') THEN {_parse_timestamp_sql(text)}
            WHEN {text} RLIKE r'{_EPOCH_PATTERN}' THEN {EPOCH} + {MICROSECOND} * CASE
                WHEN {number} < {10**11} THEN {number} * 1000000
                WHEN {number} < {10**14} THEN {number} * 1000
                WHEN {number} < {10**17} THEN {number}
                ELSE {number} div 1000
            END
        END""")


def read_number(text: str) -> Column:
    """Parse a decimal string as a 64-bit integer, rounding half away from zero."""
    return expr(f"""
        CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}'
            THEN try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT)
        END""")


def is_unparseable(text: str, parser: ColumnParser) -> Column:
    """Return whether a non-null value, including an empty string, parses to null."""
    return expr(f"{text} IS NOT NULL") & isnull(parser(text))


def _parse_timestamp_sql(text: str) -> str:
    extracted = f"regexp_extract({text}, r'{_TIME_PATTERN}', 1)"
    is_plain = f"{text} RLIKE r'{_PLAIN_TIME_PATTERN}'"
    return f"try_cast(IF({is_plain}, {text}, {extracted}) AS TIMESTAMP_NTZ)"
