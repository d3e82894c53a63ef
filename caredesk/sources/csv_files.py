"""Read CSV objects with per-file headers, accepting or rejecting each file as a whole.

Spark's CSV reader applies one header to all files by position, cannot distinguish records with
too few fields from those with too many, and reads past unclosed quotes. Objects are therefore
read as text and tokenized with built-in string functions. Small objects are parsed whole. Large
ones are split into chunks at record boundaries, so a single large export is parsed in parallel.
Both paths read the same bytes and produce the same entries without shuffling or persisting text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    when,
    zip_with,
)

from caredesk.functions.text import strip_byte_order_mark
from caredesk.sources.bucket import Objects
from caredesk.sources.entries import NOT_UTF8_REASON, as_entries, decode_objects
from caredesk.storage.scratch import materialize

SPLIT_ABOVE_BYTES = 16 * 1024 * 1024
BLOCK_BYTES = 4 * 1024 * 1024

# Tokens that export tools use for missing values.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Records are delimited by unquoted line breaks, and fields by unquoted commas.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n|\z))++'
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options: missing-value tokens and the value used to pad short records."""

    missing_values: tuple[str, ...]
    padding: str | None


EXPORT_DIALECT = Dialect(MISSING_VALUE_TOKENS, padding=None)
WORKSHEET_DIALECT = Dialect(missing_values=(), padding="")


def read_csv(
    objects: Objects,
    dialect: Dialect = EXPORT_DIALECT,
    split_above: int = SPLIT_ABOVE_BYTES,
) -> DataFrame:
    """Read CSV objects into entries, mapping fields to each file's own header."""
    if objects.largest_bytes > split_above:
        is_large = col("size_bytes") > split_above
        small = objects.where(~is_large)
        large = objects.where(is_large)
        parsed = _parse_whole(small).unionByName(_parse_in_chunks(large))
    else:
        parsed = _parse_whole(objects)
    records = parsed.selectExpr(
        "object_key",
        "reason",
        "header",
        "explode_outer(IF(reason IS NULL, rows, NULL)) AS fields",
    )
    return as_entries(records.withColumn("record", _fields_to_map(dialect)))


def _parse_whole(objects: Objects) -> DataFrame:
    """Parse each object into its rejection `reason` (if any), `header` and data `rows`."""
    validated = _tokenize(decode_objects(objects.bodies())).withColumn(
        "reason", _rejection_reason()
    )
    return validated.selectExpr(
        "object_key", "reason", "header", "slice(rows, 2, size(rows)) AS rows"
    )


def _parse_in_chunks(objects: Objects) -> DataFrame:
    """Parse like `_parse_whole`, but return one row per chunk that contains data.

    A rejected or empty object produces a single row. Chunks are read twice: once to validate
    the object and once to extract its rows.
    """
    object_window = "OVER (PARTITION BY object_key)"
    # Sort blank chunks last so that the header comes from the first chunk with a record.
    ordered_window = "OVER (PARTITION BY object_key ORDER BY records = 0, start)"
    chunk_stats = (
        _read_chunks(objects, _compute_chunk_ranges(objects))
        .withColumn("records", expr("coalesce(array_size(rows), 0)"))
        .selectExpr(
            *("object_key", "start", "end", "records", "never_closes AS unclosed"),
            f"row_number() {ordered_window} = 1 AS has_header",
            f"sum(records) {object_window} > 1 AS has_data",
            f"min(coalesce(first_failure, failure)) {object_window} AS failure",
            f"bool_and(is_text) {object_window} AS is_text",
            f"first(header) {ordered_window} AS header",
            f"max(widest) {object_window} AS widest",
        )
    )
    validated = materialize(chunk_stats.withColumn("reason", _rejection_reason()))
    is_loadable = "reason IS NULL AND has_data"
    non_empty = validated.where(f"{is_loadable} AND records > INT(has_header)")
    chunks = non_empty.selectExpr(
        "object_key", "start", "end", "has_header", "header AS names"
    )
    # To prevent a partial load, a read error at this point fails the task so that Spark retries it.
    rows_sql = """
        CASE WHEN failure IS NOT NULL THEN raise_error(concat(object_key, ': ', failure))
             WHEN has_header THEN slice(rows, 2, size(rows))
             ELSE rows END AS rows"""
    landed = _read_chunks(objects, chunks).selectExpr(
        "object_key", "names AS header", rows_sql
    )
    skipped = validated.where(f"has_header AND NOT ({is_loadable})").select(
        "object_key", "reason"
    )
    return landed.unionByName(skipped, allowMissingColumns=True)


def _read_chunks(objects: Objects, chunks: DataFrame) -> DataFrame:
    bodies = objects.folder.read_ranges(objects.spread(chunks))
    text = when(expr("start = 0"), strip_byte_order_mark("body")).otherwise(col("body"))
    return _tokenize(bodies.withColumn("text", text).drop("body"))


def _compute_chunk_ranges(objects: Objects) -> DataFrame:
    """Compute `start:end` byte ranges aligned to record boundaries.

    A line feed ends a record if an even number of quotes precedes it. Each block reports its quote
    count and two candidate boundaries: its first line feed at even and at odd quote parity. A
    running quote count across blocks selects the right one. If an object has an unclosed quote
    (`never_closes`), its unterminated last record is excluded and the object is later rejected.
    """

    def scan_block(file: pa.NativeFile, block: dict) -> list[int | None]:
        data = np.frombuffer(
            file.read_at(block["end"] - block["start"], block["start"]), np.uint8
        )
        quotes, newlines = (np.flatnonzero(data == ord(char)) for char in '"\n')
        is_odd = np.searchsorted(quotes, newlines) % 2 == 1
        offsets = (
            newlines[mask][:1] + block["start"] + 1 for mask in (~is_odd, is_odd)
        )
        return [
            *(int(offset[0]) if len(offset) else None for offset in offsets),
            len(quotes),
        ]

    sql_conf = objects.listing.sparkSession._jsparkSession.sessionState().conf()
    block_size = min(BLOCK_BYTES, sql_conf.filesMaxPartitionBytes())
    blocks = objects.listing.selectExpr(
        "object_key",
        "size_bytes",
        f"explode(sequence(0L, size_bytes - 1, {block_size})) AS start",
    ).withColumn("end", expr(f"least(start + {block_size}, size_bytes)"))
    result_field = pa.field("marks", pa.list_(pa.int64()))
    object_window = "OVER (PARTITION BY object_key)"
    by_offset = "PARTITION BY object_key ORDER BY start"
    boundaries = objects.folder.visit(
        objects.spread(blocks), scan_block, result_field
    ).selectExpr(
        "object_key",
        "size_bytes",
        f"IF(start = 0, 0, marks[INT((sum(marks[2]) OVER ({by_offset}) - marks[2]) % 2)]) AS start",
        f"sum(marks[2]) {object_window} % 2 = 1 AS never_closes",
        f"min(failure) {object_window} AS first_failure",
    )
    end_sql = f"""
        CASE WHEN first_failure IS NOT NULL THEN start
             ELSE coalesce(lead(start) OVER ({by_offset}), IF(never_closes, start, size_bytes)) END"""
    return boundaries.where("start IS NOT NULL").withColumn("end", expr(end_sql))


def _tokenize(texts: DataFrame) -> DataFrame:
    """Replace `text` with `rows` of fields and the validation columns for `_rejection_reason`.

    Each `text` must consist of complete records.
    """
    rows_sql = f"transform(regexp_extract_all(text, r'{_RECORD_PATTERN}', 0), line -> {_fields('line')})"
    return texts.selectExpr(
        "* EXCEPT (text)",
        "is_valid_utf8(text) AS is_text",
        f"{_quote_count_sql('text')} % 2 = 1 AS unclosed",
        f"{rows_sql} AS rows",
    ).selectExpr(
        "*",
        f"{_header_sql('get(rows, 0)')} AS header",
        "array_max(transform(rows, fields -> size(fields))) AS widest",
    )


def _quote_count_sql(text: str) -> str:
    return f"""(octet_length({text}) - octet_length(replace({text}, '"')))"""


def _fields(record: str) -> str:
    """Build SQL to split and unquote a record's fields. Most records need only a plain split."""
    raw_fields = f"regexp_extract_all(concat({record}, ','), r'{_FIELD_PATTERN}', 1)"
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    is_quoted = """startswith(field, '"') AND endswith(field, '"')"""
    return f"""IF(
        contains({record}, '"'),
        transform({raw_fields}, field -> IF({is_quoted}, {unquoted}, field)),
        split({record}, ','))"""


def _header_sql(fields: str) -> str:
    """Build SQL that replaces empty column names with `Unnamed: <position>`."""
    return f"transform({fields}, (name, at) -> IF(name = '', concat('Unnamed: ', at), name))"


def _rejection_reason() -> Column:
    return expr(f"""
        CASE
            WHEN failure IS NOT NULL THEN failure
            WHEN unclosed THEN 'a quote never closes'
            WHEN NOT is_text THEN '{NOT_UTF8_REASON}'
            WHEN widest > size(header) THEN format_string(
                'a record has %d fields but the header has %d', widest, size(header))
            WHEN size(array_distinct(header)) < size(header) THEN 'the header repeats a name'
        END""")


def _fields_to_map(dialect: Dialect) -> Column:
    def normalize_value(_name: Column, field: Column) -> Column:
        if dialect.missing_values:
            field = when(~field.isin(*dialect.missing_values), field)
        return coalesce(field, lit(dialect.padding))

    return map_from_arrays("header", zip_with("header", "fields", normalize_value))
